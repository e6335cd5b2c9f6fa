WITH files AS (
    SELECT file_name, written_at,
           string_split(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10)) AS lines
    FROM manifest_file
),
lines AS (
    SELECT file_name, written_at, len(lines) AS pieces,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
parsed AS (
    SELECT file_name, written_at, line_no,
           CASE WHEN regexp_full_match(line, '[\p{L}\p{N}_-]*[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]{3}serials [0-9,]*')
                THEN regexp_extract(line, '^[\p{L}\p{N}_-]*') END AS kit_product_number,
           [try_cast(token AS BIGINT) FOR token IN string_split(regexp_extract(line, '[0-9,]*$'), ',')] AS serials
    FROM lines
    WHERE line_no < pieces OR line <> ''
),
judged AS (
    SELECT *,
           CASE WHEN kit_product_number IS NULL THEN 'MALFORMED'
                WHEN line_no < max(line_no) OVER (PARTITION BY file_name, kit_product_number) THEN 'REPLACED'
                WHEN list_count(serials) < len(serials) THEN 'BAD_SERIAL'
                ELSE 'OK' END AS verdict
    FROM parsed
)
SELECT *, bool_and(verdict IN ('OK', 'REPLACED')) OVER (PARTITION BY file_name) AS file_accepted FROM judged
