WITH versions AS ${stock_versions},
holding AS (
    FROM versions
    WHERE op <> 'D' AND location_type = 1 AND quantity_available > 0
      AND location_id IS NOT NULL AND product_id IS NOT NULL
),
movements AS (
    SELECT holding.location_id, holding.product_id, change.changed_at::DATE AS movement_date, change.change_id,
           sum(if(holding.version = change.version, 1, -1) * holding.quantity_available) AS rise
    FROM versions AS change
    JOIN holding ON holding.stock_id = change.stock_id AND change.version - holding.version IN (0, 1)
    GROUP BY ALL
),
days AS (
    SELECT location_id, product_id, movement_date,
           sum(greatest(rise, 0))::BIGINT AS quantity_in, sum(greatest(-rise, 0))::BIGINT AS quantity_out,
           sum(sum(rise)) OVER (PARTITION BY location_id, product_id ORDER BY movement_date NULLS FIRST) AS closing
    FROM movements
    WHERE rise <> 0
    GROUP BY location_id, product_id, movement_date
)
SELECT location_id, product_id, movement_date, (closing - quantity_in + quantity_out)::BIGINT AS opening_quantity,
       quantity_in, quantity_out, closing::BIGINT AS closing_quantity
FROM days
WHERE movement_date IS NOT NULL
