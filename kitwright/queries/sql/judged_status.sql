WITH checked AS (
    SELECT *,
           CASE WHEN kit_barcode IS NULL OR kit_product_number IS NULL OR kit_serial_number IS NULL
                     OR kit_bin IS NULL THEN 'NULL_REQUIRED'
                WHEN greatest(length(kit_barcode), length(kit_product_number), length(kit_bin)) > 128
                     THEN 'TOO_LONG' END AS broken_rule
    FROM ${kit_status}
)
SELECT * EXCLUDE (broken_rule),
       coalesce(broken_rule, CASE WHEN row_number() OVER preferred_first > 1 THEN 'DUPLICATE_KEY' END) AS reject_reason
FROM checked
WINDOW preferred_first AS (
    PARTITION BY kit_stock_id, broken_rule
    ORDER BY list_position(['STOCK_AVAILABLE', 'COMPLETE_NEW_KIT_BUILD', 'COMPLETE_REPLENISHMENTS',
                            'NO_STOCK_AVAILABLE', 'NO_ACTION_REQUIRED', 'COMPLETE_PUTAWAY'],
                           potential_action_on_kit) NULLS LAST,
             potential_action_on_kit NULLS LAST, kit_barcode, kit_health
)
