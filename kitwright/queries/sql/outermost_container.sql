-- Walks down from every row at which a chain ends. What is never reached lies on or below a loop.
WITH RECURSIVE descent (stock_id, outcome, root_stock_id, depth, bin_id) AS (
    (SELECT id, 'ROOTED', id, 0, CASE WHEN container_type = 1 THEN container_id END
     FROM stock
     WHERE container_type IS DISTINCT FROM 2
     UNION ALL
     SELECT s.id, 'DANGLING', NULL, NULL, NULL
     FROM stock AS s ANTI JOIN stock AS holder ON holder.id = s.container_id
     WHERE s.container_type = 2)
    UNION ALL
    SELECT id, outcome, root_stock_id, depth + 1, bin_id
    FROM descent JOIN stock ON container_type = 2 AND container_id = stock_id
)
SELECT id AS stock_id, coalesce(outcome, 'LOOP') AS outcome, root_stock_id, depth, bin_id
FROM stock LEFT JOIN descent ON descent.stock_id = id
