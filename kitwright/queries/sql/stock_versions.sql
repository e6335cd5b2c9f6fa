-- Each stock row as extracted and after each of its changes, numbered in order.
SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY changed_at NULLS FIRST, change_id) AS version
FROM (SELECT id AS stock_id, 'I' AS op, * EXCLUDE (id) FROM stock UNION BY NAME SELECT * FROM stock_change)
