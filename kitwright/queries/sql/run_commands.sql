SELECT kit_stock_id, kit_product_number, kit_serial_number, t.kit_product_id IS NOT NULL AS tracked,
       s.kit_product_id IS NOT NULL AS in_snapshot, kit_health, potential_action_on_kit
FROM ${tracked_after_merge} AS t
FULL JOIN ${snapshot_after_merge} AS s USING (kit_stock_id, kit_product_number, kit_serial_number)
