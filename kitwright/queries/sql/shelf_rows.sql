SELECT s.id, s.location_id, s.product_id AS component_product_id, b.id AS bin_id, s.quantity_available
FROM stock AS s JOIN storage_bin AS b ON b.id = s.container_id AND b.location_id = s.location_id
WHERE s.stock_type IN (1, 2) AND s.quantity_available > 0 AND s.container_type = 1 AND s.product_id IS NOT NULL
