WITH p AS (
  SELECT product_id, min(product_name) AS product_name, CAST(round(avg(cost), 2) AS DECIMAL(18,2)) AS cost
  FROM stock_units GROUP BY product_id
), g AS (
  SELECT CAST(date_trunc('month', a.created_at) AS TIMESTAMP) AS month_year, a.product_id, p.product_name,
         CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS sales, CAST(sum(p.cost) AS DECIMAL(28,2)) AS cost,
         CAST(sum(a.sale_price - p.cost) AS DECIMAL(28,2)) AS profit
  FROM shop_order_items a JOIN p ON a.product_id = p.product_id
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY month_year ORDER BY profit DESC NULLS LAST) AS INTEGER) AS rank_per_month FROM g
) WHERE rank_per_month <= 5
