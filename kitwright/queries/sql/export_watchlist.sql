SELECT kit_product_number AS kit_number, coalesce(array_to_string(serials, ', '), '') AS serial_numbers
FROM ${update_watchlist}
