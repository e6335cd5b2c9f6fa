SELECT kit_product_number, kit_serial_number, product_id AS kit_product_id, serial_id AS kit_serial_id,
       stock_id AS kit_stock_id, changed_at AS first_seen_at
FROM stock_change
JOIN product ON product.id = product_id
JOIN product_serial ON product_serial.id = serial_id
JOIN ${read_watch_registry} ON kit_product_number = product_number AND kit_serial_number = serial_number
WHERE op <> 'D' AND length(product_number) <= 128
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY changed_at, change_id) = 1
