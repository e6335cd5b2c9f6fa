SELECT kit_stock_id, component_product_id, required_quantity, held_quantity, surplus_quantity,
       if(required_quantity = 0, 'FOREIGN', 'EXCESS') AS kind
FROM ${kit_balances}
QUALIFY surplus_quantity > 0 AND sum(required_quantity) OVER (PARTITION BY kit_stock_id) > 0
