WITH versions AS (
    SELECT * RENAME (id AS stock_id) FROM stock
    UNION ALL BY NAME
    (SELECT * FROM stock_change
     QUALIFY row_number() OVER (PARTITION BY stock_id, changed_at ORDER BY change_id DESC) = 1)
),
states AS (
    SELECT *, CASE WHEN op IS DISTINCT FROM 'D' AND stock_type IN (3, 4) AND inventory_type = 3
                   THEN [location_id, container_type, container_id, hold_reason] END AS place
    FROM versions
),
turns AS (
    SELECT * FROM states
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY stock_id ORDER BY changed_at NULLS FIRST)
)
SELECT stock_id AS kit_stock_id, (count(place) OVER in_time)::INT AS version,
       location_id, container_type, container_id, hold_reason,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY stock_id ORDER BY changed_at NULLS FIRST)
QUALIFY place IS NOT NULL
