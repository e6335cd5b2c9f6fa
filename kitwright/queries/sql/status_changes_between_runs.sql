WITH changed_stock AS ${apply_stock_changes},
changed_tags AS ${apply_tag_reads},
later AS (WITH stock AS (FROM changed_stock), rfid_tag AS (FROM changed_tags) FROM ${snapshot_after_merge})
SELECT kit_stock_id,
       CASE WHEN o.kit_bin IS NULL THEN 'ADDED' WHEN n.kit_bin IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       o.kit_health AS old_health, n.kit_health AS new_health,
       o.potential_action_on_kit AS old_action, n.potential_action_on_kit AS new_action,
       o.kit_bin AS old_bin, n.kit_bin AS new_bin
FROM ${publish_status_snapshot} AS o FULL JOIN later AS n USING (kit_stock_id)
WHERE old_health IS DISTINCT FROM new_health OR old_action IS DISTINCT FROM new_action
   OR old_bin IS DISTINCT FROM new_bin
