SELECT 'tracked_kits' AS target, count(*) AS rows_before, 0::BIGINT AS rows_after,
       ['kit_product_number', 'kit_serial_number', 'kit_product_id', 'kit_serial_id', 'kit_stock_id'] AS column_names,
       true AS cleared
FROM ${track_watched_kits}
UNION ALL
SELECT 'status_snapshot', count(*), 0,
       ['kit_barcode', 'kit_product_number', 'kit_serial_number', 'kit_bin', 'kit_health',
        'potential_action_on_kit', 'kit_container_id', 'kit_serial_id', 'kit_product_id', 'kit_stock_id'],
       true
FROM ${publish_status_snapshot}
