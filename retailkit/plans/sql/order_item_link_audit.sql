WITH i AS (
  SELECT id, count(*) AS copies, any_value(order_id) AS order_id, any_value(user_id) AS user_id,
         any_value(product_id) AS product_id, any_value(sale_price) AS sale_price
  FROM shop_order_items GROUP BY id
), c AS (
  SELECT i.sale_price, unnest([
    {'name': 'delivered_once', 'ok': i.copies = 1},
    {'name': 'order', 'ok': i.order_id IN (SELECT order_id FROM shop_orders)},
    {'name': 'order_user', 'ok': i.user_id = o.user_id},
    {'name': 'user', 'ok': EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)},
    {'name': 'item_count', 'ok': o.num_of_item > 0},
    {'name': 'product', 'ok': EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id)},
    {'name': 'stock', 'ok': EXISTS (SELECT 1 FROM stock_units s WHERE s.product_id = i.product_id)}
  ]) AS t
  FROM i LEFT JOIN shop_orders o ON o.order_id = i.order_id
)
SELECT t.name AS check_name, count(*) AS items, count(*) FILTER (t.ok IS DISTINCT FROM true) AS failed,
       CAST(coalesce(sum(sale_price) FILTER (t.ok IS DISTINCT FROM true), 0) AS DECIMAL(28,2)) AS failed_sales
FROM c GROUP BY t.name
