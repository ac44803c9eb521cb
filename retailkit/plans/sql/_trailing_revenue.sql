WITH days AS (
  SELECT order_id, CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS dates
  FROM shop_orders WHERE created_at >= '2022-01-15' AND created_at <= '2022-04-15'
), sold AS (
  SELECT dates, product_id, sum(sale_price) AS amount
  FROM shop_order_items JOIN days USING (order_id) GROUP BY dates, product_id
)
SELECT dates, category AS product_categories, CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS revenue
FROM sold JOIN shop_products ON id = product_id GROUP BY dates, category
