WITH changed AS ${apply_stock_changes}
SELECT * FROM (WITH stock AS (FROM changed) FROM ${publish_status_snapshot})
