WITH watched AS ${read_watch_registry}
SELECT product_number AS kit_product_number, location_type, location_id,
       count(*) AS stock_rows, count(DISTINCT serial_number) AS distinct_serials
FROM stock
JOIN product ON product.id = product_id
JOIN product_serial ON product_serial.id = serial_id
WHERE stock_type IN (3, 4)
  AND EXISTS (FROM watched WHERE watched.kit_product_number = product_number)
  AND EXISTS (FROM watched WHERE watched.kit_serial_number = serial_number)
GROUP BY ALL
