SELECT location_id, id AS stock_id, known_product_id AS component_product_id,
       product_number AS component_product_number, quantity_available AS quantity, label AS component_bin
FROM ${described_stock}
WHERE on_shelf
