WITH compared AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY container_id ORDER BY read_at) + INTERVAL 5 MINUTE AS paused
    FROM ${usable_reads}
    WHERE container_type = 2
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY container_id ORDER BY read_at) AS scan FROM compared
)
SELECT container_id AS kit_stock_id, min(read_at) AS first_read_at, max(read_at) AS last_read_at,
       count(*) AS read_count, count(DISTINCT tag_number) AS distinct_tags
FROM numbered
GROUP BY container_id, scan
