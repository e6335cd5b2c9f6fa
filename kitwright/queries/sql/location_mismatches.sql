WITH containers AS (
    SELECT 1 AS container_type, id AS container_id, 'BIN' AS container_kind, location_id AS container_location_id
    FROM storage_bin
    UNION ALL
    SELECT 2, id, 'STOCK', location_id FROM stock
)
SELECT id AS stock_id, container_kind, container_id, location_id, container_location_id
FROM stock JOIN containers USING (container_type, container_id)
WHERE location_id IS DISTINCT FROM container_location_id
