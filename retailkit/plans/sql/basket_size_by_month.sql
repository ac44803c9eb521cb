SELECT strftime(first_at, '%Y-%m') AS month_year, count(*) AS orders, CAST(sum(n) AS BIGINT) AS items,
       avg(n) AS items_per_order, count(*) FILTER (WHERE n = 1) AS single_item_orders,
       count(*) FILTER (WHERE n > 1) AS multi_item_orders
FROM (
  SELECT order_id, count(*) AS n, min(created_at) AS first_at
  FROM (SELECT DISTINCT id, order_id, created_at FROM shop_order_items WHERE status = 'completed') d
  GROUP BY order_id
) t
GROUP BY 1
