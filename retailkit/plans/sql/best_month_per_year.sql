SELECT month_id, year_id, revenue, order_number FROM (
  SELECT year_id, month_id, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue, count(*) AS order_number,
         row_number() OVER (PARTITION BY year_id ORDER BY sum(sales) DESC NULLS FIRST, month_id) AS rn
  FROM @clean_sales_remove
  GROUP BY year_id, month_id
) WHERE rn = 1
