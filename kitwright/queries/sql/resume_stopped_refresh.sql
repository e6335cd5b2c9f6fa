WITH old_snapshot AS (
    SELECT count(*) AS snapshot_rows, count(*) FILTER (kit_health = 'VALID') AS valid_kits
    FROM ${publish_status_snapshot}
),
new_tracked AS (SELECT count(*) FROM ${tracked_after_merge})
SELECT 'before' AS stage, (SELECT count(*) FROM ${track_watched_kits}) AS tracked_rows, * FROM old_snapshot
UNION ALL
SELECT 'stopped', (FROM new_tracked), * FROM old_snapshot
UNION ALL
SELECT 'resumed', (FROM new_tracked), count(*), count(*) FILTER (kit_health = 'VALID') FROM ${snapshot_after_merge}
