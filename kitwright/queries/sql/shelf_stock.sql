SELECT * EXCLUDE (location_id) FROM ${shelf_stock_by_site} WHERE location_id = 370
