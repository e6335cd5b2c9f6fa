SELECT * EXCLUDE (location_id) FROM ${transfer_counts_by_site} WHERE location_id = 370
