WITH RECURSIVE lines AS ${requirements},
paths (product_id, reached, quantity, depth) AS (
    SELECT product_id, product_id, 1::BIGINT, 0 FROM ${bill_outcomes} WHERE outcome = 'OK'
    UNION ALL
    SELECT product_id, component_product_id, quantity * required_quantity, depth + 1
    FROM paths JOIN lines ON kit_product_id = reached
)
SELECT product_id, reached AS leaf_product_id, sum(quantity)::BIGINT AS total_quantity,
       min(depth) AS min_depth, max(depth) AS max_depth
FROM paths ANTI JOIN lines ON kit_product_id = reached
WHERE depth > 0
GROUP BY ALL
