-- uses: live_lines
WITH texts AS (
    UNPIVOT (SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_date_utc$|_price$|_amount$')) FROM order_headers)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME field_name VALUE text
)
SELECT detector, id AS order_id, count(DISTINCT rule_id) AS rule_count, min(rule_id) AS first_rule_id
FROM texts JOIN phrase_rules USING (field_name)
WHERE phrase <> '' AND contains(lower(text), lower(phrase)) AND id IN (SELECT order_id FROM live_lines)
GROUP BY ALL
