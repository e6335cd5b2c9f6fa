WITH gaps AS (
    SELECT id, lag(id) OVER in_time AS previous_transfer_id,
           epoch_us(created_date) - epoch_us(lag(created_date) OVER in_time) AS microseconds
    FROM stock_transfer
    WHERE to_kit_product_id IS NOT NULL AND to_kit_serial_id IS NOT NULL AND transfer_type IS NOT NULL
      AND location_id IS NOT NULL AND created_date IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY to_kit_product_id, to_kit_serial_id, transfer_type, location_id ORDER BY created_date, id
    )
)
SELECT id AS transfer_id, previous_transfer_id, microseconds // 1000000 AS gap_seconds
FROM gaps
WHERE microseconds <= 600000000
