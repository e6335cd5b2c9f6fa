-- A site's transfers of the listed types and statuses since a cutoff, with the kit that each is aimed at.
SELECT stock_transfer.id AS transfer_id,
       transfer_type,
       status,
       created_date,
       product.product_number AS kit_product_number,
       product_serial.serial_number AS kit_serial_number
FROM stock_transfer
LEFT JOIN product ON product.id = to_kit_product_id
LEFT JOIN product_serial ON product_serial.id = to_kit_serial_id
WHERE location_id = :site
  AND created_date > CAST(:cutoff AS TIMESTAMP_NTZ)
  AND transfer_type IN (:transfer_types)
  AND status IN (:statuses)
