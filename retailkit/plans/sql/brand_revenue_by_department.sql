SELECT month_year, department, brand, revenue, buyers,
       CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY month_year, department) AS department_share
FROM (
  SELECT strftime(a.created_at, '%Y-%m') AS month_year, p.department, p.brand,
         CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT a.user_id) AS buyers
  FROM (SELECT DISTINCT id, user_id, product_id, created_at, sale_price FROM shop_order_items WHERE status = 'completed') a
  JOIN shop_products p ON a.product_id = p.id
  GROUP BY 1, 2, 3
) t
