SELECT month_id, year_id, productline, revenue, order_number, CAST(rn AS INTEGER) AS rank FROM (
  SELECT month_id, year_id, productline, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue, count(*) AS order_number,
         row_number() OVER (PARTITION BY year_id ORDER BY count(*) DESC, productline COLLATE "binary") AS rn
  FROM @clean_sales_remove
  WHERE month_id = 11
  GROUP BY year_id, month_id, productline
) WHERE rn = 1
