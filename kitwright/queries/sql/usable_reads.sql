SELECT DISTINCT * FROM tag_read
WHERE tag_number IS NOT NULL AND container_type IS NOT NULL AND container_id IS NOT NULL
