SELECT received_at::DATE AS received_day,
    count(*) AS row_count,
    count(DISTINCT change_id) AS change_count,
    count(DISTINCT change_id) FILTER (delay IS NULL) AS no_time_count,
    count(DISTINCT change_id) FILTER (delay > 3600) AS over_hour_count,
    count(DISTINCT change_id) FILTER (delay > 86400) AS over_day_count,
    max(delay) AS max_delay_seconds,
    count(DISTINCT change_id) FILTER (overtaken) AS out_of_order_count
FROM (
    SELECT *,
        floor((epoch_us(received_at) - epoch_us(updated_date_utc)) / 1e6)::BIGINT AS delay,
        EXISTS (
            SELECT 1 FROM fulfillment_changes newer
            WHERE newer.order_id = c.order_id AND newer.fulfillment_seq = c.fulfillment_seq
                AND newer.updated_date_utc > c.updated_date_utc AND newer.received_at < c.received_at
        ) AS overtaken
    FROM fulfillment_changes c
)
GROUP BY ALL
