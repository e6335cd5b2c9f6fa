WITH RECURSIVE lines AS ${requirements},
reaches (product_id, other) AS (
    SELECT kit_product_id, component_product_id FROM lines
    UNION
    SELECT product_id, component_product_id FROM reaches JOIN lines ON kit_product_id = other
),
looping AS (SELECT product_id FROM reaches WHERE product_id = other)
SELECT product_id,
       CASE WHEN product_id IN (FROM looping) THEN 'ON_LOOP'
            WHEN product_id IN (SELECT product_id FROM reaches WHERE other IN (FROM looping)) THEN 'REACHES_LOOP'
            ELSE 'OK' END AS outcome
FROM (SELECT product_id FROM reaches UNION SELECT other FROM reaches)
