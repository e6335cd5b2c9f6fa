WITH RECURSIVE lines AS (
    SELECT kit_product_id AS product_id, component_product_id, required_quantity
    FROM ${requirements}
    WHERE kit_product_id IN (SELECT product_id FROM ${bill_outcomes} WHERE outcome = 'OK')
),
given AS (
    SELECT location_id, component_product_id AS product_id, missing_quantity AS kit_demand, 0 AS shelf_quantity
    FROM ${net_component_demand}
    UNION ALL
    SELECT location_id, component_product_id, 0, supply FROM ${shelf_supply}
),
last_step AS (SELECT coalesce(max(build_level), 0) AS step FROM ${bill_build_order}),
-- Every step works out all assembly demand anew from the step before, and so gets one more level right.
plans (step, location_id, product_id, kit_demand, assembly_demand, shelf_quantity) AS (
    SELECT 0, location_id, product_id, sum(kit_demand)::BIGINT, 0::BIGINT, sum(shelf_quantity)::BIGINT
    FROM given GROUP BY location_id, product_id
    UNION ALL
    SELECT step + 1, location_id, product_id, sum(kit_demand), sum(assembly_demand), sum(shelf_quantity)
    FROM (
        SELECT * REPLACE (0 AS assembly_demand) FROM plans
        UNION ALL
        SELECT step, location_id, component_product_id, 0,
               greatest(kit_demand + assembly_demand - shelf_quantity, 0) * required_quantity, 0
        FROM plans JOIN lines USING (product_id)
    )
    WHERE step < (FROM last_step)
    GROUP BY step, location_id, product_id
)
SELECT * EXCLUDE (step), greatest(kit_demand + assembly_demand - shelf_quantity, 0) AS net_quantity,
       CASE WHEN net_quantity = 0 THEN 'SHELF' WHEN product_id IN (SELECT product_id FROM lines) THEN 'BUILD'
            ELSE 'BUY' END AS supply
FROM plans
WHERE step = (FROM last_step) AND (kit_demand > 0 OR assembly_demand > 0)
