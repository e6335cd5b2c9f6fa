-- Each document's entries under data, the last of a repeated key only.
WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body FROM watch_registry
),
entries AS (
    SELECT file_name, entry.key AS kit_product_number, entry.value::VARCHAR AS listed
    FROM documents, json_each(body, '$.data') AS entry
    WHERE json_type(body, '$.data') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_name, entry.key ORDER BY entry.id DESC) = 1
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(listed, '\[[-0-9,]*\]') THEN try_cast(listed AS BIGINT[]) END AS serials
    FROM entries
)
SELECT file_name, kit_product_number, serials,
       bool_and(coalesce(len(serials) = list_count(serials), false)) OVER (PARTITION BY file_name) AS readable
FROM typed
