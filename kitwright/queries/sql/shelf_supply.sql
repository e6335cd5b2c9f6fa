SELECT location_id, component_product_id, count(*) AS shelf_rows, sum(quantity_available)::BIGINT AS supply
FROM ${shelf_rows}
GROUP BY ALL
