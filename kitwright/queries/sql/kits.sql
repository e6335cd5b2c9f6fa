SELECT *, location_type = 1 AND location_id IS NOT NULL AS at_site
FROM stock
WHERE stock_type IN (3, 4) AND inventory_type = 3
