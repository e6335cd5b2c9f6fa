WITH aged AS (
    SELECT *, (epoch_us(TIMESTAMP '2024-01-31') - epoch_us(created_date)) / 86400e6 AS days
    FROM ${open_inbound_transfers}
    LEFT JOIN (SELECT DISTINCT product_id, serial_id FROM ${kits})
      ON product_id = to_kit_product_id AND serial_id = to_kit_serial_id
)
SELECT location_id,
       CASE WHEN days IS NULL THEN 'UNDATED' WHEN days < 0 THEN 'FUTURE' WHEN days < 14 THEN 'UNDER_14'
            WHEN days < 30 THEN 'UNDER_30' WHEN days < 90 THEN 'UNDER_90' ELSE 'OLDER' END AS age_band,
       count(*) AS transfers, count(*) FILTER (product_id IS NULL) AS without_kit,
       min(created_date) AS oldest_created
FROM aged
GROUP BY ALL
