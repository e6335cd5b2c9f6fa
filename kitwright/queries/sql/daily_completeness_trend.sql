WITH days AS (SELECT unnest(generate_series(DATE '2024-01-31', DATE '2024-02-07', INTERVAL 1 DAY)) AS day),
versions AS (SELECT * RENAME (id AS stock_id) FROM stock UNION ALL BY NAME SELECT * FROM stock_change),
standing AS (
    SELECT * FROM days JOIN versions ON changed_at IS NULL OR changed_at < day
    QUALIFY row_number() OVER (PARTITION BY day, stock_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'D'
),
held AS (
    SELECT day, container_id AS stock_id, product_id AS component_product_id, sum(quantity_available) AS pieces
    FROM standing
    WHERE stock_type = 2 AND container_type = 2 AND quantity_available > 0
    GROUP BY ALL
),
kits AS (
    SELECT day, stock_id, coalesce(sum(required_quantity), 0) AS required,
           sum(greatest(coalesce(required_quantity, 0) - coalesce(pieces, 0), 0)) AS missing
    FROM standing
    LEFT JOIN ${requirements} ON kit_product_id = product_id
    LEFT JOIN held USING (day, stock_id, component_product_id)
    WHERE stock_type IN (3, 4) AND inventory_type = 3
    GROUP BY ALL
)
SELECT day::DATE AS as_of_date,
       CASE WHEN required = 0 THEN 'NO_BILL' WHEN missing = 0 THEN 'COMPLETE'
            WHEN missing = required THEN 'EMPTY' ELSE 'PARTIAL' END AS state,
       count(*) AS kits, sum(missing)::BIGINT AS missing_pieces
FROM kits
GROUP BY ALL
