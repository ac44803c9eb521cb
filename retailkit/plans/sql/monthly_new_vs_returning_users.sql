WITH f AS (SELECT user_id, strftime(min(created_at), '%Y-%m') AS first_month FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT strftime(o.created_at, '%Y-%m') AS month_year,
       count(DISTINCT o.user_id) FILTER (WHERE strftime(o.created_at, '%Y-%m') = f.first_month) AS new_users,
       count(DISTINCT o.user_id) FILTER (WHERE strftime(o.created_at, '%Y-%m') <> f.first_month) AS returning_users,
       count(*) AS orders
FROM shop_orders o JOIN f ON o.user_id = f.user_id
GROUP BY 1
