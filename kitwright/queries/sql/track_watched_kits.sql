SELECT * FROM ${watched_stock} WHERE length(kit_product_number) <= 128
