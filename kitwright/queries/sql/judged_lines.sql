SELECT * FROM ${judged_lines_by_site} SEMI JOIN ${kits_in_scope} USING (kit_stock_id)
