WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM shop_order_items),
c AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
p AS (
  SELECT l.product_id AS a, r.product_id AS b, count(*) AS together
  FROM held l JOIN held r ON l.order_id = r.order_id AND l.product_id < r.product_id GROUP BY ALL
)
SELECT a AS product_a, b AS product_b, together AS orders_together, ca.orders AS orders_a, cb.orders AS orders_b,
       together / n AS support, together / ca.orders AS confidence_ab, together / cb.orders AS confidence_ba,
       CAST(together * n AS DOUBLE) / (ca.orders * cb.orders) AS lift
FROM p, n, c ca, c cb WHERE ca.product_id = a AND cb.product_id = b
