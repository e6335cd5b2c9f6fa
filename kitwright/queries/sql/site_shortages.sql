SELECT * FROM ${kit_balances} WHERE missing_quantity > 0 AND at_site
