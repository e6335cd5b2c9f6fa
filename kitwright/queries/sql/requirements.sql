SELECT product_id AS kit_product_id, component_product_id, sum(DISTINCT quantity)::BIGINT AS required_quantity
FROM product_component
WHERE quantity > 0 AND product_id IS NOT NULL AND component_product_id IS NOT NULL
GROUP BY ALL
