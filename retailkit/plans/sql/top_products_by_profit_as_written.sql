WITH i AS (
  SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month_year, product_id,
         sum(sale_price) AS price_sum, count(*) AS n_rows, count(sale_price) AS n_priced
  FROM shop_order_items GROUP BY 1, 2
), u AS (
  SELECT product_id, product_name, count(*) AS n_units, sum(cost) AS cost_sum
  FROM stock_units GROUP BY 1, 2
), g AS (
  SELECT month_year, i.product_id, u.product_name,
         CAST(price_sum * n_units AS DECIMAL(28,2)) AS sales,
         CAST(cost_sum * n_rows AS DECIMAL(28,2)) AS cost,
         CAST(CASE WHEN n_priced > 0 THEN price_sum * n_units - cost_sum * n_priced END AS DECIMAL(28,2)) AS profit
  FROM i JOIN u ON i.product_id = u.product_id
)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY month_year ORDER BY profit DESC NULLS LAST) AS INTEGER) AS rank_per_month FROM g
) WHERE rank_per_month <= 5
