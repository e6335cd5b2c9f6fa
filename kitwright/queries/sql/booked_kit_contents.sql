WITH described AS ${described_stock}
SELECT holder.id AS kit_stock_id, holder.product_number AS kit_product_number,
       holder.serial_number AS kit_serial_number, coalesce(holder.label, '--') AS kit_bin,
       piece.product_id AS component_product_id, piece.edi_number AS component_edi_number,
       piece.lot_id, lot.lot_number AS component_lot_number, sum(piece.quantity_available)::BIGINT AS quantity
FROM described AS piece
JOIN described AS holder ON holder.id = piece.container_id
LEFT JOIN product_lot AS lot ON lot.id = piece.lot_id
WHERE piece.is_content AND piece.at_site AND piece.location_id = 370 AND holder.product_number IS NOT NULL
GROUP BY ALL
