WITH counted AS (
    SELECT tag_number, count(*) AS row_count,
           count(DISTINCT last_known_container_type || ':' || last_known_container_id) AS places,
           count(DISTINCT product_lot_id) AS lots
    FROM rfid_tag
    WHERE tag_number IS NOT NULL
    GROUP BY tag_number
)
SELECT *, CASE WHEN lots > 1 THEN 'SEVERAL_LOTS' WHEN places > 1 THEN 'SEVERAL_PLACES' ELSE 'REPEATED' END AS finding
FROM counted
WHERE row_count > 1
