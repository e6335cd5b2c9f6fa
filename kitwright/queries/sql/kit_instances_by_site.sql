SELECT location_id, id AS kit_stock_id, product_number AS kit_product_number,
       known_serial_id AS kit_serial_id, serial_number AS kit_serial_number,
       coalesce(label, '--') AS kit_bin, container_id AS kit_container_id, hold_reason, hold_note
FROM ${described_stock}
WHERE is_kit AND at_site
