SELECT * FROM @clean_sales_remove
