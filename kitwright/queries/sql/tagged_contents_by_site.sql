WITH described AS ${described_stock}
SELECT piece.location_id, holder.product_number AS kit_product_number,
       holder.serial_number AS kit_serial_number, coalesce(holder.label, '--') AS kit_bin,
       piece.edi_number AS component_edi_number, lot.lot_number AS component_lot_number, tag.tag_number,
       sum(piece.quantity_available)::BIGINT AS quantity
FROM described AS piece
JOIN described AS holder ON holder.id = piece.container_id
JOIN rfid_tag AS tag ON tag.product_lot_id = piece.lot_id AND tag.last_known_container_id = holder.id
LEFT JOIN product_lot AS lot ON lot.id = piece.lot_id
WHERE piece.is_content AND piece.at_site AND tag.last_known_container_type = 2
  AND holder.product_number IS NOT NULL
GROUP BY ALL
