SELECT month_year, status, orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY month_year) AS share
FROM (SELECT strftime(created_at, '%Y-%m') AS month_year, status, count(*) AS orders FROM shop_orders GROUP BY 1, 2) t
