-- Every stock row with what its ids stand for, and with the tests that most queries make.
SELECT s.*, p.id AS known_product_id, p.product_number, p.edi_number,
       n.id AS known_serial_id, n.serial_number, b.label, b.zone,
       s.stock_type IN (3, 4) AND s.inventory_type = 3 AS is_kit,
       s.location_type = 1 AND s.location_id IS NOT NULL AS at_site,
       s.stock_type = 2 AND s.container_type = 2 AS is_content,
       s.stock_type IN (1, 2) AND s.quantity_available > 0 AND b.location_id = s.location_id AS on_shelf
FROM stock AS s
LEFT JOIN product AS p ON p.id = s.product_id
LEFT JOIN product_serial AS n ON n.id = s.serial_id
LEFT JOIN ${labelled_bins} AS b ON b.id = CASE WHEN s.container_type = 1 THEN s.container_id END
