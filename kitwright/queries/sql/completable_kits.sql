SELECT kit_stock_id, location_id, count(*) AS short_components,
       count(*) FILTER (missing_quantity <= supply) AS covered_components,
       bool_and(missing_quantity <= coalesce(supply, 0)) AS completable
FROM ${site_shortages} LEFT JOIN ${shelf_supply} USING (location_id, component_product_id)
GROUP BY ALL
