-- Where the stock of the listed types is whose number and, independently, whose serial are on the watchlist.
SELECT product.product_number AS kit_product_number,
       location_type,
       location_id,
       count(*) AS stock_rows,
       count(DISTINCT product_serial.serial_number) AS distinct_serials
FROM stock
JOIN product ON product.id = stock.product_id
JOIN product_serial ON product_serial.id = stock.serial_id
WHERE stock_type IN (:stock_types)
  AND product.product_number IN (:watched_numbers)
  AND product_serial.serial_number IN (:watched_serials)
GROUP BY product.product_number, location_type, location_id
