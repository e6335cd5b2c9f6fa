SELECT kit_stock_id, kit_product_id, kit_product_number, kit_serial_number, kit_bin, hold_reason,
       component_product_id, required_quantity, resolved, component_lot_number, tag_number,
       component_qty_in_kit, component_qty_on_shelf, component_bin, number_of_transfers_in,
       line_count, pieces_missing
FROM ${judged_lines}
