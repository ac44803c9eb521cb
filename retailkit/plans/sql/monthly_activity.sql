SELECT strftime(created_at, '%Y-%m') AS month_year, count(DISTINCT user_id) AS total_users, count(order_id) AS total_orders
FROM shop_order_items
WHERE status = 'completed' AND created_at BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2022-04-30 00:00:00'
GROUP BY 1
