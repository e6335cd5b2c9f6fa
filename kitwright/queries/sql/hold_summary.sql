WITH kits AS (SELECT *, count(*) OVER (PARTITION BY location_id) AS site_kits FROM ${kits} WHERE at_site)
SELECT location_id, coalesce(names.hold_name, 'UNNAMED_HOLD') AS hold_name, count(DISTINCT id) AS held_kits,
       coalesce(sum(piece.quantity_available), 0)::BIGINT AS locked_pieces,
       count(DISTINCT id) / min(site_kits) AS share_of_site
FROM kits
LEFT JOIN ${hold_names} AS names USING (hold_reason)
LEFT JOIN ${pieces_inside} AS piece ON kit_stock_id = id
WHERE hold_reason > 0
GROUP BY 1, 2
