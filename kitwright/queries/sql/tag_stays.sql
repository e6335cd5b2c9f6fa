WITH compared AS (
    SELECT *, [container_type, container_id] IS DISTINCT FROM
              lag([container_type, container_id]) OVER (PARTITION BY tag_number ORDER BY read_at, read_id) AS moved
    FROM ${usable_reads}
),
numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY tag_number ORDER BY read_at, read_id))::INT AS stay_no
    FROM compared
)
SELECT tag_number, stay_no, container_type, container_id,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at, count(*) AS read_count,
       lead(min(read_at)) OVER (PARTITION BY tag_number ORDER BY stay_no) AS left_at
FROM numbered
GROUP BY tag_number, stay_no, container_type, container_id
