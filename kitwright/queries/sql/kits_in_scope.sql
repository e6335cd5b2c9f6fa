WITH watchlist AS ${read_watch_registry}
SELECT * FROM ${kit_instances}
WHERE kit_product_number IN (SELECT kit_product_number FROM watchlist)
  AND kit_serial_number IN (SELECT kit_serial_number FROM watchlist)
