WITH lacks AS (SELECT *, count(*) OVER (PARTITION BY kit_stock_id) AS lacks FROM ${site_shortages}),
counted AS (
    SELECT location_id, component_product_id, count(*) AS short_kits,
           sum(missing_quantity)::BIGINT AS missing_quantity, count(*) FILTER (lacks = 1) AS sole_blocker_kits
    FROM lacks
    GROUP BY ALL
)
SELECT location_id,
       (row_number() OVER (
           PARTITION BY location_id ORDER BY short_kits DESC, missing_quantity DESC, component_product_id
       ))::INT AS place,
       * EXCLUDE (location_id)
FROM counted
QUALIFY place <= 10
