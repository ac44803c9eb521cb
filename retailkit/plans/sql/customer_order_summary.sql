WITH o AS (
  SELECT user_id, count(*) AS orders, min(created_at) AS first_order_at, max(created_at) AS last_order_at
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
), i AS (
  SELECT o.user_id, count(DISTINCT a.id) AS items,
         sum(a.sale_price) FILTER (WHERE a.status NOT IN ('cancelled', 'returned')) AS spend
  FROM @distinct_items a JOIN shop_orders o ON a.order_id = o.order_id
  WHERE o.user_id IS NOT NULL
  GROUP BY o.user_id
)
SELECT u.id AS user_id, coalesce(o.orders, 0) AS orders, coalesce(i.items, 0) AS items,
       CAST(coalesce(i.spend, 0) AS DECIMAL(28,2)) AS spend, o.first_order_at, o.last_order_at,
       strftime(o.first_order_at, '%Y-%m') AS cohort_month
FROM shop_users u LEFT JOIN o ON u.id = o.user_id LEFT JOIN i ON u.id = i.user_id
