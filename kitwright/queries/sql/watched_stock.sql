SELECT kit_product_number, kit_serial_number, product_id AS kit_product_id, serial_id AS kit_serial_id,
       id AS kit_stock_id
FROM ${described_stock}
JOIN ${read_watch_registry} ON product_number = kit_product_number AND serial_number = kit_serial_number
