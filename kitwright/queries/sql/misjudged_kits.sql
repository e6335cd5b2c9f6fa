SELECT kit_stock_id, kit_product_number, kit_serial_number, kit_health, state, missing_pieces, surplus_pieces,
       if(kit_health = 'VALID', 'FALSELY_VALID', 'FALSELY_SHORT') AS finding
FROM ${publish_status_snapshot} JOIN ${kit_completeness} USING (kit_stock_id)
WHERE (kit_health = 'VALID' AND missing_pieces > 0)
   OR (kit_health IN ('INVALID', 'EMPTY', 'REPLENISHMENT') AND state = 'COMPLETE')
