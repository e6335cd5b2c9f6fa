SELECT t.id AS transfer_id, created_date, min(changed_at) AS first_placed_at,
       (epoch_us(min(changed_at)) - epoch_us(created_date)) // 1000000 AS wait_seconds
FROM ${open_inbound_transfers} AS t
JOIN ${kits} AS kit ON product_id = to_kit_product_id AND serial_id = to_kit_serial_id
LEFT JOIN ${placements} ON kit_stock_id = kit.id AND changed_at >= created_date
WHERE created_date IS NOT NULL
GROUP BY t.id, created_date
