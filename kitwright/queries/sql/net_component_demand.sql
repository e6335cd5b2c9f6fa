SELECT location_id, component_product_id, count(*) AS short_kits,
       sum(lack.missing_quantity)::BIGINT AS missing_quantity, coalesce(min(supply), 0) AS shelf_quantity,
       greatest(sum(lack.missing_quantity) - coalesce(min(supply), 0), 0)::BIGINT AS order_quantity
FROM ${site_shortages} AS lack LEFT JOIN ${shelf_supply} USING (location_id, component_product_id)
GROUP BY location_id, component_product_id
