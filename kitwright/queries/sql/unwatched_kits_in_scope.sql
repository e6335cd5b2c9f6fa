SELECT kit_stock_id, kit_product_number, kit_serial_number
FROM ${kits_in_scope} ANTI JOIN ${read_watch_registry} USING (kit_product_number, kit_serial_number)
WHERE NOT starts_with(kit_product_number, 'ZPB')
