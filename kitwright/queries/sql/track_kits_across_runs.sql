WITH first_run AS ${track_watched_kits},
changed AS ${apply_stock_changes},
second_run AS (WITH stock AS (FROM changed) FROM ${tracked_after_merge})
SELECT *, 1 AS added_in_run FROM first_run
UNION ALL
SELECT *, 2 FROM second_run ANTI JOIN first_run USING (kit_stock_id)
