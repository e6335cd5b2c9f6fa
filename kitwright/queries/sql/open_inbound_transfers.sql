SELECT * FROM stock_transfer WHERE transfer_type IN (1, 13) AND status IN (0, 1)
