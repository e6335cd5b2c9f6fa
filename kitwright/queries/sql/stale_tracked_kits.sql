SELECT kit_stock_id, kit_product_number, kit_serial_number, if(id IS NULL, 'DELETED', 'RELABELLED') AS finding,
       product_id AS current_product_id, serial_id AS current_serial_id
FROM ${track_watched_kits} LEFT JOIN ${apply_stock_changes} ON id = kit_stock_id
WHERE product_id IS DISTINCT FROM kit_product_id OR serial_id IS DISTINCT FROM kit_serial_id
