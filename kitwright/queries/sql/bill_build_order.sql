SELECT product_id, outcome, CASE WHEN outcome = 'OK' THEN coalesce(max(max_depth), 0) END AS build_level
FROM ${bill_outcomes} LEFT JOIN ${explode_nested_bills} USING (product_id)
GROUP BY product_id, outcome
