WITH evidence AS (
    SELECT kit_stock_id, lot_id, quantity_available AS pieces, NULL AS tag_number FROM ${pieces_inside}
    UNION ALL
    SELECT last_known_container_id, product_lot_id, 0, tag_number FROM rfid_tag WHERE last_known_container_type = 2
),
counted AS (
    SELECT kit_stock_id, lot_id, sum(pieces)::BIGINT AS booked_quantity, count(DISTINCT tag_number) AS tags_seen
    FROM evidence
    WHERE lot_id IS NOT NULL AND kit_stock_id IN (SELECT id FROM ${kits})
    GROUP BY ALL
)
SELECT *, CASE WHEN tags_seen = 0 THEN 'UNTAGGED' WHEN booked_quantity = 0 THEN 'UNBOOKED'
               WHEN tags_seen < booked_quantity THEN 'TOO_FEW_TAGS' ELSE 'TOO_MANY_TAGS' END AS finding
FROM counted
WHERE booked_quantity <> tags_seen
