SELECT productline, year_id, month_id, revenue,
       CAST(sum(revenue) OVER (PARTITION BY productline, year_id ORDER BY month_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS revenue_to_date
FROM (
  SELECT productline, year_id, month_id, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue
  FROM @clean_sales_remove
  GROUP BY 1, 2, 3
) t
