WITH tracked AS (
    SELECT count(*) AS offered, count(*) FILTER (length(kit_product_number) > 128) AS rejected
    FROM ${watched_stock}
),
snapshot AS (
    SELECT count(*) AS offered, count(*) FILTER (reject_reason <> 'DUPLICATE_KEY') AS rejected,
           count(*) FILTER (reject_reason = 'DUPLICATE_KEY') AS skipped,
           count(*) FILTER (reject_reason IS NULL) AS inserted
    FROM ${judged_status}
)
SELECT 1 AS run, 'tracked_kits' AS target, offered, rejected, 0 AS skipped,
       offered - rejected AS inserted, offered - rejected AS stored
FROM tracked
UNION ALL
SELECT 2, 'tracked_kits', offered, rejected, offered - rejected, 0, offered - rejected FROM tracked
UNION ALL
SELECT unnest([1, 2]), 'status_snapshot', offered, rejected, skipped, inserted, inserted FROM snapshot
