SELECT container_id AS kit_stock_id, product_id, lot_id, quantity_available
FROM stock
WHERE stock_type = 2 AND container_type = 2 AND quantity_available > 0
