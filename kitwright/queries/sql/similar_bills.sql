WITH sets AS ${bill_sets}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_components,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.component = b.component AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
