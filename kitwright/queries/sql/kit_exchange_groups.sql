WITH RECURSIVE sightings AS (
    SELECT tag_number, last_known_container_id AS id FROM rfid_tag WHERE last_known_container_type = 2
    UNION
    SELECT tag_number, container_id FROM tag_read WHERE container_type = 2
),
visits AS (SELECT * FROM sightings SEMI JOIN ${kits} USING (id)),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM visits AS a JOIN visits AS b USING (tag_number) WHERE a.id <> b.id
),
reaches (kit_stock_id, reached) AS (
    SELECT one, other FROM links
    UNION
    SELECT kit_stock_id, other FROM reaches JOIN links ON one = reached
)
SELECT kit_stock_id, min(reached) AS group_id, count(*) AS group_size FROM reaches GROUP BY kit_stock_id
