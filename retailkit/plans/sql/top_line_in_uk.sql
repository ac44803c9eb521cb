SELECT year_id, productline, revenue FROM (
  SELECT CAST(year(orderdate) AS INTEGER) AS year_id, productline, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue,
         row_number() OVER (PARTITION BY year(orderdate) ORDER BY sum(sales) DESC NULLS FIRST, productline COLLATE "binary") AS rn
  FROM @clean_sales_remove
  WHERE country = 'UK'
  GROUP BY year(orderdate), productline
) WHERE rn = 1
