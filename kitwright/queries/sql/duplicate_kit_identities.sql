SELECT product_number AS kit_product_number, serial_number AS kit_serial_number, list(id ORDER BY id) AS stock_ids,
       count(DISTINCT product_id) AS product_ids, count(DISTINCT serial_id) AS serial_ids,
       count(DISTINCT location_id) AS locations
FROM ${described_stock}
WHERE is_kit AND product_number IS NOT NULL AND serial_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
