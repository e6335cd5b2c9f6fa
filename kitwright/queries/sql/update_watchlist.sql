SELECT kit_product_number, list_sort(list_distinct(list(kit_serial_number))) AS serials
FROM ${merged_watchlist}
GROUP BY kit_product_number
