WITH candidates AS (
    SELECT location_id, created_date, created_date::DATE + unnest(range(15))::INT AS window_end
    FROM ${open_inbound_transfers}
    WHERE location_id IS NOT NULL
)
SELECT location_id, window_end, count(*) AS open_transfers, min(created_date) AS oldest_created
FROM candidates
WHERE created_date > window_end - 14 AND created_date <= window_end
GROUP BY ALL
