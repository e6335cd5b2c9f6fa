SELECT product_number AS kit_product_number, serial_number AS kit_serial_number,
       known_product_id AS kit_product_id, known_serial_id AS kit_serial_id, id AS kit_stock_id
FROM ${described_stock}
WHERE is_kit AND at_site AND location_id = 370 AND starts_with(zone, 'Fitter''s Row')
