SELECT productline, year_id, dealsize, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue
FROM @clean_sales_remove
GROUP BY productline, year_id, dealsize
