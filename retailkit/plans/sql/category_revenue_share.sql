SELECT month_year, category, revenue, CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY month_year) AS share
FROM (
  SELECT strftime(a.created_at, '%Y-%m') AS month_year, p.category, CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT DISTINCT id, product_id, created_at, sale_price FROM shop_order_items WHERE status = 'completed') a
  JOIN shop_products p ON a.product_id = p.id
  GROUP BY 1, 2
) t
