SELECT * EXCLUDE (at_site, surplus_quantity) FROM ${kit_balances} WHERE missing_quantity > 0
