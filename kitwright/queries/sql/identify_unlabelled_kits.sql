WITH unlabelled AS (SELECT kit.id AS kit_stock_id FROM ${kits} AS kit ANTI JOIN product ON product.id = kit.product_id),
contents AS (
    SELECT kit_stock_id, product_id AS component, count(*) OVER (PARTITION BY kit_stock_id) AS size
    FROM unlabelled JOIN ${pieces_inside} USING (kit_stock_id)
    WHERE product_id IS NOT NULL
    GROUP BY kit_stock_id, product_id
),
scored AS (
    SELECT kit_stock_id, product_id, count(*) / (contents.size + bill.size - count(*)) AS similarity
    FROM contents JOIN ${bill_sets} AS bill USING (component)
    GROUP BY kit_stock_id, product_id, contents.size, bill.size
)
SELECT kit_stock_id, product_id AS best_product_id, similarity
FROM unlabelled LEFT JOIN scored USING (kit_stock_id)
QUALIFY row_number() OVER (PARTITION BY kit_stock_id ORDER BY similarity DESC, product_id) = 1
