-- Every reconciled line of every kit, written out in full, with its totals and health.
WITH spelled_out AS (
    SELECT DISTINCT * EXCLUDE (kit_edi_number, kit_description)
    FROM ${kit_instances_by_site}
    JOIN ${kit_bom_lines} USING (kit_product_number)
    LEFT JOIN (SELECT * EXCLUDE (kit_bin) RENAME (quantity AS in_kit) FROM ${tagged_contents_by_site})
        USING (location_id, kit_product_number, kit_serial_number, component_edi_number)
    LEFT JOIN (SELECT location_id, component_product_id, quantity AS pack, component_bin FROM ${shelf_stock_by_site})
        USING (location_id, component_product_id)
    WHERE kit_serial_number IS NOT NULL
),
totalled AS (
    SELECT spelled_out.*, hold_name,
           coalesce(in_kit, 0) AS component_qty_in_kit, coalesce(pack, 0) AS component_qty_on_shelf,
           coalesce(counts.number_of_transfers_in, 0) AS number_of_transfers_in,
           count(*) OVER (PARTITION BY location_id, kit_product_number, kit_serial_number, resolved) AS line_count,
           (sum(required_quantity - coalesce(in_kit, 0))
               OVER (PARTITION BY location_id, kit_product_number, kit_serial_number))::BIGINT AS pieces_missing
    FROM spelled_out
    LEFT JOIN ${transfer_counts_by_site} AS counts USING (location_id, kit_serial_id)
    LEFT JOIN ${hold_names} USING (hold_reason)
),
health_grid (fill, in_assembly, supplied, health) AS (VALUES
    ('full', false, false, 'VALID'), ('full', false, true, 'VALID'), ('full', true, false, 'AWAITING_PUTAWAY'),
    ('part', false, false, 'INVALID'), ('part', false, true, 'REPLENISHMENT'),
    ('part', true, false, 'AWAITING_PUTAWAY'),
    ('bare', false, false, 'EMPTY'), ('bare', false, true, 'EMPTY'),
    ('bare', true, false, 'AWAITING_STOCK'), ('bare', true, true, 'NEW_KIT_BUILD'),
    ('beyond', false, true, 'REPLENISHMENT')
)
SELECT totalled.*, coalesce(health, 'MANUEL_INVESTIGATION_REQUIRED') AS kit_health
FROM totalled
LEFT JOIN health_grid
  ON in_assembly = (kit_bin = 'New Kit Assembly-0-0') AND supplied = (number_of_transfers_in > 0)
 AND fill = CASE WHEN pieces_missing > line_count THEN 'beyond' WHEN pieces_missing = line_count THEN 'bare'
                 WHEN pieces_missing > 0 THEN 'part' WHEN pieces_missing = 0 THEN 'full' END
