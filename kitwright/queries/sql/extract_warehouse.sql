WITH filled AS (
    SELECT 'stock' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM stock
    UNION ALL BY NAME
    SELECT 'product' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM product
    UNION ALL BY NAME
    SELECT 'product_component' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM product_component
    UNION ALL BY NAME
    SELECT 'product_serial' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM product_serial
    UNION ALL BY NAME
    SELECT 'product_lot' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM product_lot
    UNION ALL BY NAME
    SELECT 'storage_bin' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM storage_bin
    UNION ALL BY NAME
    SELECT 'rfid_tag' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM rfid_tag
    UNION ALL BY NAME
    SELECT 'stock_transfer' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) FROM stock_transfer
)
SELECT table_name, column_name, row_count, row_count - with_value AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE with_value)
