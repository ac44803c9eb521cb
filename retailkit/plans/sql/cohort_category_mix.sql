WITH firsts AS (
  SELECT user_id, min(created_at) AS first_at FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1
), bought AS (
  SELECT DISTINCT id, user_id, product_id, created_at, sale_price FROM shop_order_items
  WHERE status = 'completed' AND user_id IS NOT NULL
)
SELECT strftime(f.first_at, '%Y-%m') AS cohort_month,
       CAST((year(b.created_at) - year(f.first_at)) * 12 + month(b.created_at) - month(f.first_at) + 1 AS INTEGER) AS month_number,
       p.category, count(DISTINCT b.user_id) AS buyers, CAST(sum(b.sale_price) AS DECIMAL(28,2)) AS revenue
FROM bought b
JOIN firsts f ON f.user_id = b.user_id
JOIN shop_products p ON p.id = b.product_id
GROUP BY 1, 2, 3
