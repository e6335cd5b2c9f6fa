-- For tables that come in one batch each, with just their declared columns.
SELECT table_name, 0 AS batch, row_count, []::VARCHAR[] AS missing_columns, []::VARCHAR[] AS mistyped_columns,
       []::VARCHAR[] AS extra_columns, true AS sound, (SELECT count(*) FROM ${publish_status_snapshot}) AS snapshot_rows
FROM ${table_sizes}
