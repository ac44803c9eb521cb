SELECT country, year_id, revenue, order_lines, orders, customers,
       CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY year_id) AS year_share
FROM (
  SELECT country, CAST(year(orderdate) AS INTEGER) AS year_id, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue,
         count(*) AS order_lines, count(DISTINCT ordernumber) AS orders, count(DISTINCT customername) AS customers
  FROM @clean_sales_remove
  GROUP BY 1, 2
) t
