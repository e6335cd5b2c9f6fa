WITH demand AS (
    SELECT *, sum(missing_quantity) OVER (PARTITION BY location_id, component_product_id ORDER BY kit_stock_id) AS upto
    FROM ${site_shortages}
),
supply AS (
    SELECT *, sum(quantity_available) OVER (PARTITION BY location_id, component_product_id ORDER BY id) AS upto
    FROM ${shelf_rows}
)
SELECT kit_stock_id, id AS shelf_stock_id, location_id, component_product_id, bin_id,
       (least(demand.upto, supply.upto)
           - greatest(demand.upto - missing_quantity, supply.upto - quantity_available))::BIGINT AS quantity
FROM demand JOIN supply USING (location_id, component_product_id)
WHERE quantity > 0
