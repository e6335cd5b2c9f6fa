WITH RECURSIVE links AS (
    SELECT a.id AS one, b.id AS other FROM product AS a JOIN product AS b USING (product_number)
    UNION
    SELECT a.id, b.id FROM product AS a JOIN product AS b USING (edi_number)
),
reaches (product_id, reached) AS (
    SELECT id, id FROM product
    UNION
    SELECT product_id, other FROM reaches JOIN links ON one = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reaches GROUP BY product_id
