SELECT * EXCLUDE (location_id) FROM ${tagged_contents_by_site} WHERE location_id = 370
