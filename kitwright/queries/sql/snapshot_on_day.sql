-- The snapshot at the start of the one date in "replayed". Moving the transfers back moves their cutoff on.
WITH changes_so_far AS (FROM stock_change WHERE changed_at < (FROM replayed)),
reads_so_far AS (FROM tag_read WHERE read_at < (FROM replayed)),
manifests_so_far AS (FROM manifest_file WHERE written_at < (FROM replayed)),
moved_transfers AS (
    SELECT * REPLACE (created_date - to_days(((FROM replayed) - DATE '2024-01-31')::INT) AS created_date)
    FROM stock_transfer
),
stock_then AS (FROM (WITH stock_change AS (FROM changes_so_far) FROM ${apply_stock_changes})),
tags_then AS (FROM (WITH tag_read AS (FROM reads_so_far) FROM ${apply_tag_reads}))
SELECT (FROM replayed) AS as_of_date, * FROM (
    WITH stock AS (FROM stock_then), rfid_tag AS (FROM tags_then), stock_transfer AS (FROM moved_transfers),
         manifest_file AS (FROM manifests_so_far)
    FROM ${snapshot_after_merge}
)
