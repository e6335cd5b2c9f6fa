SELECT kit_stock_id, kit_product_id, format('{} ({})', kit_product_number, kit_serial_number) AS kit_name,
       kit_bin, component_product_id, component_product_number, component_description, required_quantity,
       component_lot_number, string_agg(tag_number, ',' ORDER BY tag_number) AS tags,
       component_qty_in_kit, component_qty_on_shelf, component_bin,
       line_count - pieces_missing AS total_pieces_in_kit, pieces_missing, kit_health,
       hold_name AS hold_reason_description, hold_note
FROM ${judged_lines}
GROUP BY ALL
