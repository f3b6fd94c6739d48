-- uses: labeled_lines
WITH daily AS (
    SELECT dc, created_date_utc::DATE AS created_day, count(*) AS line_count,
        count(*) FILTER (lower(external_fulfillment_status) LIKE '%fail%') AS failed_lines
    FROM labeled_lines
    WHERE created_date_utc IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT d.*, sum(p.failed_lines) / sum(p.line_count) AS usual_rate
    FROM daily d
    LEFT JOIN daily p ON p.dc IS NOT DISTINCT FROM d.dc AND d.created_day - p.created_day BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT *,
    CASE WHEN usual_rate > 0 AND usual_rate < 1
         THEN (failed_lines - line_count * usual_rate) / sqrt(line_count * usual_rate * (1 - usual_rate))
    END AS z_score,
    coalesce(z_score > 3, false) AS is_spike
FROM rated
