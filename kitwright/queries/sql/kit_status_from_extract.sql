-- The extract holds null for empty text.
WITH products AS (
    SELECT id, nullif(product_number, '') AS product_number, nullif(edi_number, '') AS edi_number,
           nullif(description, '') AS description
    FROM product
),
lots AS (SELECT id, nullif(lot_number, '') AS lot_number FROM product_lot),
tags AS (SELECT * REPLACE (nullif(tag_number, '') AS tag_number) FROM rfid_tag)
SELECT * FROM (WITH product AS (FROM products), product_lot AS (FROM lots), rfid_tag AS (FROM tags) FROM ${kit_status})
