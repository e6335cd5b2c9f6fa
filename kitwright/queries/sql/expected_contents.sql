SELECT kit_stock_id, kit_product_id, kit_product_number, kit_serial_id, kit_serial_number, kit_bin,
       hold_reason, component_product_id, component_edi_number, required_quantity, resolved
FROM ${kits_in_scope} JOIN ${kit_bom_lines} USING (kit_product_number)
