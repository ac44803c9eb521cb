SELECT *, CAST(sum(revenue) OVER (PARTITION BY product_categories ORDER BY dates ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_revenue
FROM @trailing_revenue
