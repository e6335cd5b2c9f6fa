SELECT kit_product_number, kit_serial_number, coalesce(bool_and(kit_health = 'VALID'), false) AS retired
FROM ${read_watch_registry} LEFT JOIN ${publish_status_snapshot} USING (kit_product_number, kit_serial_number)
GROUP BY ALL
