-- Follows the walks step by step until no chance worth counting is left in an open state.
-- uses: labeled_changes
WITH RECURSIVE states AS (
    SELECT order_id, fulfillment_seq,
        row_number() OVER in_time AS step,
        last_value(dc) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS dc,
        CASE WHEN lower(delivery_status) = 'canceled' THEN 'canceled'
             WHEN tracking_number IS NOT NULL THEN 'shipped'
             WHEN lower(external_fulfillment_status) LIKE '%fail%' THEN 'failed'
             WHEN lower(external_fulfillment_status) = 'backordered' THEN 'backordered'
             WHEN lower(external_fulfillment_status) <> 'new' THEN 'accepted'
             ELSE 'new' END AS state
    FROM labeled_changes
    WINDOW in_time AS (PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc NULLS FIRST, change_id)
), pairs AS (
    SELECT dc, state, lead(state, 1, 'stuck') OVER in_time AS target
    FROM states
    WINDOW in_time AS (PARTITION BY order_id, fulfillment_seq ORDER BY step)
    QUALIFY NOT bool_or(state IN ('shipped', 'canceled')) OVER in_time
), chain AS (
    SELECT dc, state, target, count(*) / sum(count(*)) OVER (PARTITION BY dc, state) AS chance
    FROM pairs
    GROUP BY dc, state, target
), walks AS (
    SELECT * FROM chain
    UNION ALL
    SELECT w.dc, w.state, c.target, sum(w.chance * c.chance)
    FROM walks w JOIN chain c ON c.dc IS NOT DISTINCT FROM w.dc AND c.state = w.target
    WHERE w.chance > 1e-18
    GROUP BY w.dc, w.state, c.target
)
SELECT dc, state,
    sum(if(target = 'shipped', chance, 0)) AS p_shipped,
    sum(if(target = 'canceled', chance, 0)) AS p_canceled,
    sum(if(target = 'stuck', chance, 0)) AS p_stuck
FROM walks
GROUP BY ALL
