WITH entries AS (SELECT * FROM ${registry_entries} WHERE readable),
pairs AS (SELECT kit_product_number, unnest(serials) AS kit_serial_number FROM entries)
SELECT DISTINCT kit_product_number, kit_serial_number
FROM entries LEFT JOIN pairs USING (kit_product_number)
