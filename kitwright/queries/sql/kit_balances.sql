-- Per kit and component that it requires or holds.
WITH kits AS (SELECT id AS kit_stock_id, product_id AS kit_product_id, location_id, at_site FROM ${kits}),
entries AS (
    SELECT kits.*, component_product_id, required_quantity AS required, 0 AS held
    FROM kits JOIN ${requirements} USING (kit_product_id)
    UNION ALL
    SELECT kits.*, product_id, 0, quantity_available
    FROM kits JOIN ${pieces_inside} USING (kit_stock_id)
    WHERE product_id IS NOT NULL
)
SELECT kit_stock_id, component_product_id, kit_product_id, location_id, at_site,
       sum(required)::BIGINT AS required_quantity, sum(held)::BIGINT AS held_quantity,
       greatest(sum(required - held), 0)::BIGINT AS missing_quantity,
       greatest(sum(held - required), 0)::BIGINT AS surplus_quantity
FROM entries
GROUP BY ALL
