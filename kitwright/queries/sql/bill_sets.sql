SELECT kit_product_id AS product_id, component_product_id AS component,
       count(*) OVER (PARTITION BY kit_product_id) AS size
FROM ${requirements}
