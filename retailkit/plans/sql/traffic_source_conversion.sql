SELECT u.traffic_source, strftime(u.created_at, '%Y-%m') AS signup_month,
       count(*) AS users, count(b.user_id) AS buyers, CAST(count(b.user_id) AS DOUBLE) / count(*) AS conversion
FROM shop_users u
LEFT JOIN (SELECT DISTINCT user_id FROM shop_orders WHERE status = 'completed' AND user_id IS NOT NULL) b ON u.id = b.user_id
GROUP BY 1, 2
