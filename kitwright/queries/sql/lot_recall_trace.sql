SELECT piece.lot_id, kit_stock_id, lot_number, location_id, sum(piece.quantity_available)::BIGINT AS quantity,
       coalesce(kit.hold_reason > 0, false) AS kit_on_hold
FROM ${pieces_inside} AS piece
JOIN ${kits} AS kit ON kit.id = kit_stock_id
LEFT JOIN product_lot AS lot ON lot.id = piece.lot_id
WHERE piece.lot_id IN (SELECT lot_id FROM stock WHERE hold_reason = 2)
GROUP BY ALL
