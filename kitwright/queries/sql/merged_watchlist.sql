WITH merged AS ${merged_registry}
SELECT * FROM (WITH watch_registry AS (FROM merged) FROM ${read_watch_registry})
