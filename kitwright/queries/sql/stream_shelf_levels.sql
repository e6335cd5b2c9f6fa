WITH changed AS ${apply_stock_changes}
SELECT location_id, component_product_id AS product_id, shelf_rows, supply AS shelf_quantity
FROM (WITH stock AS (FROM changed) FROM ${shelf_supply})
