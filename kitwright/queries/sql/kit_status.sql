SELECT * EXCLUDE (location_id) FROM ${kit_status_all_sites} SEMI JOIN ${kits_in_scope} USING (kit_stock_id)
