SELECT strftime(first_at, '%Y-%m') AS cohort_month, count(*) AS buyers,
       count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       avg(CASE WHEN n > 1 THEN (epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0 / (n - 1) END) AS avg_days_between_orders
FROM (SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n
      FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id) t
GROUP BY 1
