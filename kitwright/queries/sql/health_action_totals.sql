WITH snapshot AS (
    SELECT *, coalesce(potential_action_on_kit, 'UNNAMED_HOLD') AS named FROM ${publish_status_snapshot}
),
totals AS (
    SELECT kit_health, named, count(*) AS kits, count(DISTINCT kit_product_number) AS kit_numbers
    FROM snapshot
    GROUP BY CUBE (kit_health, named)
)
SELECT coalesce(kit_health, 'ALL') AS kit_health, coalesce(named, 'ALL') AS action, kits, kit_numbers,
       kits / (SELECT count(*) FROM snapshot) AS share
FROM totals
WHERE kits > 0
