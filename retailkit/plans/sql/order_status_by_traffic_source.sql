SELECT traffic_source, status, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY traffic_source) AS share
FROM (
  SELECT u.traffic_source, o.status, count(*) AS orders
  FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
  WHERE o.user_id IS NOT NULL
  GROUP BY 1, 2
) t
