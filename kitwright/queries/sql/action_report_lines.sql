SELECT *, count(*) OVER (PARTITION BY kit_product_number, potential_action_on_kit) AS count_of_serials
FROM (SELECT DISTINCT kit_product_number, potential_action_on_kit, kit_serial_number FROM ${publish_status_snapshot})
WHERE potential_action_on_kit IN (
    'STOCK_AVAILABLE', 'COMPLETE_NEW_KIT_BUILD', 'NO_STOCK_AVAILABLE', 'PICK_SHORTAGE', 'COMPLETE_REPLENISHMENTS',
    'COMPLETE_PUTAWAY', 'MANUEL_INVESTIGATION_REQUIRED', 'EMPTY', 'CORPORATE_HOLD', 'NO_ACTION_REQUIRED'
)
