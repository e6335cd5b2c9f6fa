SELECT * FROM stock WHERE id NOT IN (SELECT stock_id FROM stock_change)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op)
FROM stock_change
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'D'
