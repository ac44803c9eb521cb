SELECT * FROM @stock_on_hand
