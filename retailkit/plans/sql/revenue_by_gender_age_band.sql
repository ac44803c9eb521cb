SELECT u.gender, CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT a.user_id) AS buyers,
       count(*) AS items, CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS revenue
FROM @distinct_items a JOIN shop_users u ON a.user_id = u.id
WHERE a.status = 'completed'
GROUP BY 1, 2
