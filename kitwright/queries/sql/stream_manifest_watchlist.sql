WITH mentions AS (
    SELECT kit_product_number, unnest(serials) AS kit_serial_number, file_name, written_at
    FROM ${judged_manifest_lines}
    WHERE file_accepted AND verdict = 'OK'
    UNION ALL BY NAME
    SELECT * FROM ${read_watch_registry} WHERE kit_serial_number IS NOT NULL
)
SELECT kit_product_number, kit_serial_number, bool_or(file_name IS NULL) AS in_registry,
       count(DISTINCT file_name) AS manifests, min(written_at) AS first_written_at
FROM mentions
GROUP BY ALL
