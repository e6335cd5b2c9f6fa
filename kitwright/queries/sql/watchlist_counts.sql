WITH watchlists AS (
    SELECT 'saved' AS stage, * FROM ${read_watch_registry}
    UNION ALL
    SELECT 'merged', * FROM ${merged_watchlist}
)
SELECT stage, count(DISTINCT kit_product_number) AS kit_numbers, count(kit_serial_number) AS pairs,
       count(DISTINCT kit_serial_number) AS distinct_serials
FROM (VALUES ('saved'), ('merged')) AS stages (stage) LEFT JOIN watchlists USING (stage)
GROUP BY stage
