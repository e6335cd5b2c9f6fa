WITH entries AS (
    SELECT location_id, component_product_id, quantity_available AS pieces FROM ${shelf_rows}
    UNION ALL
    SELECT location_id, component_product_id, -missing_quantity FROM ${site_shortages}
),
balances AS (
    SELECT location_id, component_product_id, sign(sum(pieces)) AS side, abs(sum(pieces)) AS size
    FROM entries
    GROUP BY ALL
),
lined_up AS (
    SELECT *, sum(size) OVER (PARTITION BY component_product_id, side ORDER BY size DESC, location_id) AS upto
    FROM balances
)
SELECT component_product_id, spare.location_id AS from_location_id, lack.location_id AS to_location_id,
       (least(spare.upto, lack.upto) - greatest(spare.upto - spare.size, lack.upto - lack.size))::BIGINT AS quantity
FROM lined_up AS spare JOIN lined_up AS lack USING (component_product_id)
WHERE spare.side = 1 AND lack.side = -1 AND quantity > 0
