SELECT change_id, kit_stock_id, lot_id, changed_at, count(DISTINCT read_id) AS confirming_reads,
       min(read_at) AS first_read_at
FROM ${placements}
LEFT JOIN tag_read
  ON container_type = 2 AND container_id = kit_stock_id AND product_lot_id = lot_id
 AND read_at BETWEEN changed_at - INTERVAL 30 MINUTE AND changed_at + INTERVAL 30 MINUTE
GROUP BY ALL
