-- uses: labeled_changes
SELECT dc, date_trunc('hour', updated_date_utc) AS hour_start, count(*) AS change_count,
    count(*) FILTER (lower(external_fulfillment_status) LIKE '%fail%') AS failed_changes,
    failed_changes / change_count AS fail_rate
FROM labeled_changes
WHERE updated_date_utc IS NOT NULL
GROUP BY dc, hour_start
