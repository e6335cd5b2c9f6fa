WITH totals AS (
    SELECT id AS kit_stock_id, coalesce(sum(required_quantity), 0)::BIGINT AS required_pieces,
           coalesce(sum(missing_quantity), 0)::BIGINT AS missing_pieces,
           coalesce(sum(surplus_quantity), 0)::BIGINT AS surplus_pieces
    FROM ${kits} LEFT JOIN ${kit_balances} AS balance ON balance.kit_stock_id = id
    GROUP BY id
)
SELECT *, CASE WHEN required_pieces = 0 THEN 'NO_BILL' WHEN missing_pieces = 0 THEN 'COMPLETE'
               WHEN missing_pieces = required_pieces THEN 'EMPTY' ELSE 'PARTIAL' END AS state
FROM totals
