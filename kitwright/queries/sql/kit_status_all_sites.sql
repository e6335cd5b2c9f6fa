-- The action by health, without a pack and with one of another size than the missing pieces.
WITH action_grid (kit_health, without_pack, with_pack) AS (VALUES
    ('VALID', 'NO_ACTION_REQUIRED', 'NO_ACTION_REQUIRED'),
    ('NEW_KIT_BUILD', 'COMPLETE_NEW_KIT_BUILD', 'COMPLETE_NEW_KIT_BUILD'),
    ('REPLENISHMENT', 'COMPLETE_REPLENISHMENTS', 'COMPLETE_REPLENISHMENTS'),
    ('INVALID', 'NO_STOCK_AVAILABLE', 'NO_STOCK_AVAILABLE'),
    ('AWAITING_STOCK', 'NO_STOCK_AVAILABLE', 'NO_STOCK_AVAILABLE'),
    ('AWAITING_PUTAWAY', 'NO_STOCK_AVAILABLE', 'COMPLETE_PUTAWAY'),
    ('EMPTY', 'NO_STOCK_AVAILABLE', NULL),
    ('MANUEL_INVESTIGATION_REQUIRED', 'NO_STOCK_AVAILABLE', NULL)
)
SELECT DISTINCT location_id, format('Z-{}-{}', kit_product_id, kit_serial_number) AS kit_barcode,
       kit_product_number, kit_serial_number, if(kit_bin = '--', 'OTHER_BIN', kit_bin) AS kit_bin, kit_health,
       CASE WHEN pack IS NULL THEN without_pack
            WHEN pack = pieces_missing THEN 'STOCK_AVAILABLE'
            ELSE coalesce(with_pack, if(hold_reason > 0, hold_name, kit_health)) END AS potential_action_on_kit,
       kit_container_id, kit_serial_id, kit_product_id, kit_stock_id
FROM ${judged_lines_by_site} JOIN action_grid USING (kit_health)
