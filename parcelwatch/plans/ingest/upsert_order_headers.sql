-- uses: load_order_exports
WITH winners AS (
    SELECT * EXCLUDE (export_id, exported_at)
    FROM load_order_exports
    WHERE id IS NOT NULL AND exported_at > '2024-02-14 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC) = 1
)
SELECT h.*, 'kept' AS action FROM order_headers h ANTI JOIN winners USING (id)
UNION ALL
SELECT *, if(id IN (SELECT id FROM order_headers), 'replaced', 'inserted') FROM winners
