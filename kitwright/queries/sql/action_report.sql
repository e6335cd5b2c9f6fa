WITH lists AS (
    SELECT kit_product_number, lower(potential_action_on_kit) AS action,
           array_to_string(list_sort(list(DISTINCT kit_serial_number)), ', ') AS serials,
           count(DISTINCT kit_serial_number)::INT AS size
    FROM ${publish_status_snapshot}
    GROUP BY ALL
),
report AS (
    SELECT kit_product_number,
        max(if(action = 'stock_available', serials, '')) AS stock_available,
        max(if(action = 'stock_available', size, 0)) AS count_of_stock_available,
        max(if(action = 'complete_new_kit_build', serials, '')) AS complete_new_kit_build,
        max(if(action = 'complete_new_kit_build', size, 0)) AS count_of_complete_new_kit_build,
        max(if(action = 'no_stock_available', serials, '')) AS no_stock_available,
        max(if(action = 'no_stock_available', size, 0)) AS count_of_no_stock_available,
        max(if(action = 'pick_shortage', serials, '')) AS pick_shortage,
        max(if(action = 'pick_shortage', size, 0)) AS count_of_pick_shortage,
        max(if(action = 'complete_replenishments', serials, '')) AS complete_replenishments,
        max(if(action = 'complete_replenishments', size, 0)) AS count_of_complete_replenishments,
        max(if(action = 'complete_putaway', serials, '')) AS complete_putaway,
        max(if(action = 'complete_putaway', size, 0)) AS count_of_complete_putaway,
        max(if(action = 'manuel_investigation_required', serials, '')) AS manuel_investigation_required,
        max(if(action = 'manuel_investigation_required', size, 0)) AS count_of_manuel_investigation_required,
        max(if(action = 'empty', serials, '')) AS empty,
        max(if(action = 'empty', size, 0)) AS count_of_empty,
        max(if(action = 'corporate_hold', serials, '')) AS corporate_hold,
        max(if(action = 'corporate_hold', size, 0)) AS count_of_corporate_hold,
        max(if(action = 'no_action_required', serials, '')) AS no_action_required,
        max(if(action = 'no_action_required', size, 0)) AS count_of_no_action_required
    FROM lists
    GROUP BY kit_product_number
),
counted AS (SELECT *, list_value(*COLUMNS('^count_of_')) AS counts FROM report)
SELECT kit_product_number, CASE WHEN list_min(counts) > 0 THEN list_sum(counts)::INT END AS total_count_or_serials,
       * EXCLUDE (kit_product_number, counts)
FROM counted
