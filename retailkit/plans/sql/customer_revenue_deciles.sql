WITH c AS (
  SELECT customername, sum(sales) AS revenue FROM @clean_sales_remove
  WHERE customername IS NOT NULL GROUP BY 1
), t AS (
  SELECT ntile(10) OVER (ORDER BY revenue DESC NULLS LAST, customername) AS decile, revenue FROM c
), d AS (
  SELECT decile, count(*) AS customers, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM t GROUP BY 1
)
SELECT decile, customers, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       CAST(sum(revenue) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
FROM d
