SELECT productline, country, year_id, dealsize, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue, count(*) AS order_lines,
       count(DISTINCT ordernumber) AS orders, count(DISTINCT customername) AS customers
FROM @clean_sales_remove GROUP BY CUBE (productline, country, year_id, dealsize)
