SELECT 'stock' AS table_name, count(*) AS row_count FROM stock
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'product_component', count(*) FROM product_component
UNION ALL SELECT 'product_serial', count(*) FROM product_serial
UNION ALL SELECT 'product_lot', count(*) FROM product_lot
UNION ALL SELECT 'storage_bin', count(*) FROM storage_bin
UNION ALL SELECT 'rfid_tag', count(*) FROM rfid_tag
UNION ALL SELECT 'stock_transfer', count(*) FROM stock_transfer
