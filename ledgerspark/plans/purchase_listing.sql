-- Every stock lot.
SELECT id, owner, stock_symbol, stock_name, purchase_date, quantity, purchase_price FROM stock_purchases
