WITH links (source_table, source_column, target_table, ids) AS (VALUES
    ('stock', 'product_id', 'product', (SELECT list(product_id) FROM stock)),
    ('stock', 'serial_id', 'product_serial', (SELECT list(serial_id) FROM stock)),
    ('stock', 'lot_id', 'product_lot', (SELECT list(lot_id) FROM stock)),
    ('stock', 'container_id', 'storage_bin', (SELECT list(container_id) FROM stock WHERE container_type = 1)),
    ('stock', 'container_id', 'stock', (SELECT list(container_id) FROM stock WHERE container_type = 2)),
    ('product_component', 'product_id', 'product', (SELECT list(product_id) FROM product_component)),
    ('product_component', 'component_product_id', 'product',
        (SELECT list(component_product_id) FROM product_component)),
    ('rfid_tag', 'product_lot_id', 'product_lot', (SELECT list(product_lot_id) FROM rfid_tag)),
    ('rfid_tag', 'last_known_container_id', 'storage_bin',
        (SELECT list(last_known_container_id) FROM rfid_tag WHERE last_known_container_type = 1)),
    ('rfid_tag', 'last_known_container_id', 'stock',
        (SELECT list(last_known_container_id) FROM rfid_tag WHERE last_known_container_type = 2)),
    ('stock_transfer', 'to_kit_product_id', 'product', (SELECT list(to_kit_product_id) FROM stock_transfer)),
    ('stock_transfer', 'to_kit_serial_id', 'product_serial', (SELECT list(to_kit_serial_id) FROM stock_transfer))
),
targets AS (
    SELECT 'product' AS target_table, id, true AS found FROM product
    UNION ALL SELECT 'product_serial', id, true FROM product_serial
    UNION ALL SELECT 'product_lot', id, true FROM product_lot
    UNION ALL SELECT 'storage_bin', id, true FROM storage_bin
    UNION ALL SELECT 'stock', id, true FROM stock
),
uses AS (SELECT * EXCLUDE (ids), unnest(ids) AS id, true AS used FROM links)
SELECT source_table, source_column, target_table, count(used) AS checked_rows,
       count(used) - count(id) AS null_rows, count(id) - count(found) AS dangling_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS dangling_ids
FROM links
LEFT JOIN uses USING (source_table, source_column, target_table)
LEFT JOIN targets USING (target_table, id)
GROUP BY ALL
