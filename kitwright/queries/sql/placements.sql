SELECT DISTINCT change_id, container_id AS kit_stock_id, lot_id, changed_at
FROM stock_change
WHERE op = 'I' AND stock_type = 2 AND container_type = 2 AND container_id IS NOT NULL
