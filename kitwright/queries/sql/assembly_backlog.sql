WITH waiting AS (
    SELECT kit.id, kit.location_id, kit.product_id, min(t.created_date) AS first_inbound
    FROM ${kits} AS kit
    JOIN ${labelled_bins} AS bin ON bin.id = kit.container_id
    LEFT JOIN ${open_inbound_transfers} AS t
      ON t.location_id = kit.location_id AND t.to_kit_product_id = kit.product_id
     AND t.to_kit_serial_id = kit.serial_id AND t.created_date > TIMESTAMP '2024-01-17'
    WHERE at_site AND container_type = 1 AND label = 'New Kit Assembly-0-0'
    GROUP BY ALL
)
SELECT location_id, product_id AS kit_product_id, count(*) AS waiting_kits,
       count(*) FILTER (kit_stock_id IS NULL) AS untouched_kits,
       count(first_inbound) AS supplied_kits, min(first_inbound) AS oldest_inbound
FROM waiting LEFT JOIN (SELECT DISTINCT kit_stock_id FROM ${pieces_inside}) ON kit_stock_id = id
GROUP BY ALL
