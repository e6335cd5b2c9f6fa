WITH latest AS (
    SELECT * FROM ${usable_reads}
    QUALIFY row_number() OVER (PARTITION BY tag_number ORDER BY read_at DESC, read_id DESC) = 1
)
SELECT * FROM rfid_tag ANTI JOIN latest USING (tag_number)
UNION ALL
SELECT tag_number,
       coalesce(product_lot_id,
                (SELECT min(t.product_lot_id) FROM rfid_tag AS t WHERE t.tag_number = latest.tag_number)),
       container_type, container_id
FROM latest
