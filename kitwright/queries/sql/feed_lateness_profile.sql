WITH records AS (
    SELECT 'stock_change' AS feed, change_id AS id, epoch_us(changed_at) AS micros, count(*) AS deliveries
    FROM stock_change GROUP BY ALL
    UNION ALL
    SELECT 'tag_read', read_id, epoch_us(read_at), count(*) FROM tag_read GROUP BY ALL
),
timed AS (SELECT *, max(micros) OVER (PARTITION BY feed ORDER BY id) - micros AS late FROM records)
SELECT feed,
       CASE WHEN late = 0 THEN 'IN_ORDER' WHEN late <= 60e6 THEN 'MINUTE' WHEN late <= 3600e6 THEN 'HOUR'
            WHEN late <= 86400e6 THEN 'DAY' ELSE 'LONGER' END AS band,
       count(*) AS records, sum(deliveries - 1)::BIGINT AS repeated_deliveries, max(late) // 1000000 AS max_late_seconds
FROM timed
GROUP BY ALL
