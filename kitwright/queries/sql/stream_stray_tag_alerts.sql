SELECT read_id, read_at, tag_number, container_id AS seen_in_stock_id,
       min(last_known_container_id) AS recorded_stock_id
FROM ${usable_reads} JOIN rfid_tag USING (tag_number)
WHERE container_type = 2 AND last_known_container_type = 2 AND last_known_container_id IS NOT NULL
GROUP BY read_id, read_at, tag_number, container_id
HAVING bool_and(last_known_container_id <> container_id)
