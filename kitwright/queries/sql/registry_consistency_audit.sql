WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body FROM watch_registry
),
contents AS (
    SELECT file_name, bool_and(readable) AS typed,
           bool_and(serials = list_sort(list_distinct(serials))) AS tidy,
           list(kit_product_number ORDER BY kit_product_number) AS kits,
           list_sort(list_distinct(flatten(list(serials)))) AS serials
    FROM ${registry_entries}
    GROUP BY file_name
),
checked AS (
    SELECT *, coalesce(json_type(body, '$.data') = 'OBJECT', false) AND coalesce(typed, true) AS readable
    FROM documents LEFT JOIN contents USING (file_name)
)
SELECT file_name, readable,
       CASE WHEN readable THEN coalesce(tidy, true) END AS arrays_tidy,
       CASE WHEN readable THEN json_extract(body, '$.kits')::VARCHAR
            IS NOT DISTINCT FROM to_json(coalesce(kits, []))::VARCHAR END AS kits_match,
       CASE WHEN readable THEN json_extract(body, '$.serials')::VARCHAR
            IS NOT DISTINCT FROM to_json(coalesce(serials, []))::VARCHAR END AS serials_match
FROM checked
