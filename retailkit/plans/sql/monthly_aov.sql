SELECT month_year, distinct_users,
       CAST(sign(s) * ((2 * abs(s) + orders) // (2 * orders)) / 1000000 AS DECIMAL(38,6)) AS average_order_value
FROM (
  SELECT strftime(created_at, '%Y-%m') AS month_year, count(DISTINCT user_id) AS distinct_users,
         CAST(sum(sale_price) * 1000000 AS HUGEINT) AS s, count(DISTINCT order_id) AS orders
  FROM shop_order_items
  WHERE status = 'completed' AND created_at BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2022-04-30 00:00:00'
  GROUP BY 1
)
