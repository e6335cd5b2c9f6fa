SELECT kit_product_number, kit_serial_number,
       CASE WHEN NOT EXISTS (FROM product AS p WHERE p.product_number = kit_product_number) THEN 'UNKNOWN_NUMBER'
            WHEN count(id) = 0 THEN 'NOT_STOCKED'
            WHEN starts_with(kit_product_number, 'ZPB') THEN 'EXCLUDED_PREFIX'
            WHEN count(*) FILTER (is_kit) = 0 THEN 'NOT_A_KIT'
            WHEN count(*) FILTER (is_kit AND at_site AND location_id = 370) = 0 THEN 'ELSEWHERE' END AS reason
FROM ${read_watch_registry}
LEFT JOIN ${described_stock} ON product_number = kit_product_number AND serial_number = kit_serial_number
WHERE kit_serial_number IS NOT NULL
GROUP BY kit_product_number, kit_serial_number
HAVING reason IS NOT NULL
