SELECT user_id, min(created_at) AS first_order_at, strftime(min(created_at), '%Y-%m') AS cohort_month, count(*) AS orders
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
