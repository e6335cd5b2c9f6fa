SELECT DISTINCT kit_stock_id, kit_product_id, line_count, kit_bin, pieces_missing,
       number_of_transfers_in, kit_health
FROM ${judged_lines}
