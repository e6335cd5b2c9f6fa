SELECT location_id, kit_product_id, coalesce(supply, 0) // required_quantity AS buildable,
       component_product_id AS limiting_component_id
FROM (SELECT DISTINCT location_id, product_id AS kit_product_id FROM ${kits} WHERE at_site)
JOIN ${requirements} USING (kit_product_id)
LEFT JOIN ${shelf_supply} USING (location_id, component_product_id)
QUALIFY row_number() OVER (PARTITION BY location_id, kit_product_id ORDER BY buildable, component_product_id) = 1
