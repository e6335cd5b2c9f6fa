SELECT * FROM (VALUES
    (1, 'CORPORATE_HOLD'), (2, 'AWAITING_QC_CHECK'), (3, 'INVENTORY_STAGING'), (4, 'MISSING_ITEMS'),
    (5, 'PICK_SHORTAGE'), (6, 'CYCLE_COUNT_IN_PROGRESS'), (7, 'NOT_FOUND_DURING_CYCLE_COUNT')
) AS names (hold_reason, hold_name)
