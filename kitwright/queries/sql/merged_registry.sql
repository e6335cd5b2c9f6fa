-- The saved documents, and one more for each line that counts in an accepted manifest.
SELECT file_name, body FROM watch_registry
UNION ALL
SELECT concat('manifest ', file_name, ' line ', line_no),
       json_object('data', json_object(kit_product_number, serials))::VARCHAR
FROM ${judged_manifest_lines}
WHERE file_accepted AND verdict = 'OK'
