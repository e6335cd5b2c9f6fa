SELECT * EXCLUDE (location_id) FROM ${kit_instances_by_site} WHERE location_id = 370
