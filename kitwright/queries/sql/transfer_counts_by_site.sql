SELECT kit.location_id, kit.kit_serial_id, count(DISTINCT t.id) AS number_of_transfers_in
FROM ${open_inbound_transfers} AS t
JOIN ${kit_bom_lines} AS bill ON bill.kit_product_id = t.to_kit_product_id
JOIN ${kit_instances_by_site} AS kit
  ON kit.kit_product_number = bill.kit_product_number AND kit.kit_serial_id = t.to_kit_serial_id
 AND kit.location_id = t.location_id
WHERE t.created_date > TIMESTAMP '2024-01-17'
GROUP BY ALL
