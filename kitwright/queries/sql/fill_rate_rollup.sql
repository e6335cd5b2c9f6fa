WITH kits AS (
    SELECT kit_stock_id, location_id, kit_product_id, sum(required_quantity) AS required,
           sum(least(held_quantity, required_quantity)) AS filled
    FROM ${kit_balances}
    WHERE at_site AND required_quantity > 0
    GROUP BY ALL
)
SELECT CASE grouping(location_id, kit_product_id) WHEN 0 THEN 'PRODUCT' WHEN 1 THEN 'SITE' ELSE 'ALL' END AS level,
       location_id, kit_product_id, count(*) AS kits, count(*) FILTER (filled = required) AS complete_kits,
       sum(required)::BIGINT AS required_pieces, sum(filled)::BIGINT AS filled_pieces,
       sum(filled) / sum(required) AS fill_rate
FROM kits
GROUP BY ROLLUP (location_id, kit_product_id)
HAVING count(*) > 0
