"""DuckDB equivalents of the corpus queries that can be expressed in SQL, using views named after the tables."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT)) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.row_no, query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(query.steps, other.steps)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.row_no <> other.row_no
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, string_split(nullif(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM numbered)
), judged AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 10 AS goes FROM lines GROUP BY trimmed
), cleaned AS (
    SELECT row_no, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS kept,
           count(*) AS n_lines, count(*) FILTER (goes) AS n_lines_removed
    FROM lines JOIN judged USING (trimmed)
    GROUP BY row_no
)
SELECT doc_id, coalesce(kept, text) AS text, lang, source, length(coalesce(kept, text)) AS n_chars,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM numbered LEFT JOIN cleaned USING (row_no)
"""

SIMILAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS components, sqrt(list_sum([x::DOUBLE * x FOR x IN embedding])) AS norm
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM vectors AS one JOIN vectors AS other ON len(one.components) = len(other.components)
    WHERE one.vec_id <> other.vec_id AND one.norm > 0 AND other.norm > 0
      AND list_dot_product(one.components, other.components) / (one.norm * other.norm) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""
