SELECT * FROM @trailing_revenue ORDER BY dates, product_categories
