SELECT id AS transfer_id, transfer_type, status, created_date,
       (SELECT product_number FROM product WHERE product.id = to_kit_product_id) AS kit_product_number,
       (SELECT serial_number FROM product_serial WHERE product_serial.id = to_kit_serial_id) AS kit_serial_number
FROM stock_transfer
WHERE location_id = 370 AND transfer_type IN (1, 13) AND status IN (0, 1) AND created_date > '2024-01-17'
