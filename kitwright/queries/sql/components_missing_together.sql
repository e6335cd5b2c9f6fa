WITH partial_kits AS (SELECT kit_stock_id FROM ${kit_completeness} WHERE state = 'PARTIAL'),
lacks AS (
    SELECT kit_stock_id, component_product_id AS component, count(*) OVER (PARTITION BY component) AS kits
    FROM ${kit_shortages} JOIN partial_kits USING (kit_stock_id)
)
SELECT a.component AS component_a, b.component AS component_b, count(*) AS kits_both,
       a.kits AS kits_a, b.kits AS kits_b,
       count(*) * (SELECT count(*) FROM partial_kits) / (a.kits * b.kits) AS lift
FROM lacks AS a JOIN lacks AS b ON a.kit_stock_id = b.kit_stock_id AND a.component < b.component
GROUP BY a.component, b.component, a.kits, b.kits
HAVING count(*) >= 3
