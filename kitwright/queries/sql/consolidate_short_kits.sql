WITH short AS (
    SELECT *, sum(missing_quantity) OVER (PARTITION BY kit_stock_id) AS missing_pieces
    FROM ${kit_balances}
    WHERE at_site AND required_quantity > 0
    QUALIFY missing_pieces > 0
),
enough AS (
    SELECT location_id, kit_product_id, sum(held_quantity) // required_quantity AS kits
    FROM short
    GROUP BY location_id, kit_product_id, component_product_id, required_quantity
),
parties AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY location_id, kit_product_id ORDER BY missing_pieces, kit_stock_id) AS turn,
           turn <= receivers AS receives
    FROM short JOIN (SELECT location_id, kit_product_id, min(kits) AS receivers FROM enough GROUP BY ALL)
    USING (location_id, kit_product_id)
),
amounts AS (
    SELECT *, if(receives, missing_quantity, 0) AS wanted, if(receives, surplus_quantity, held_quantity) AS spare
    FROM parties
),
lined_up AS (
    SELECT *, sum(wanted) OVER (pieces ORDER BY turn) AS wanted_upto,
           sum(spare) OVER (pieces ORDER BY turn DESC) AS spare_upto
    FROM amounts
    WINDOW pieces AS (PARTITION BY location_id, kit_product_id, component_product_id)
)
SELECT giver.kit_stock_id AS from_kit_stock_id, taker.kit_stock_id AS to_kit_stock_id, component_product_id,
       location_id, kit_product_id,
       (least(taker.wanted_upto, giver.spare_upto)
           - greatest(taker.wanted_upto - taker.wanted, giver.spare_upto - giver.spare))::BIGINT AS quantity
FROM lined_up AS taker JOIN lined_up AS giver USING (location_id, kit_product_id, component_product_id)
WHERE quantity > 0
