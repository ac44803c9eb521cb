-- Each order with items: its month, the value its items count for, their number and their cost.
SELECT date_trunc('month', created_at) AS month_start, paid * num_of_item AS value, item_rows, cost
FROM shop_orders
JOIN (SELECT order_id, sum(sale_price) AS paid, count(*) AS item_rows FROM shop_order_items GROUP BY order_id) USING (order_id)
LEFT JOIN (
  SELECT order_id, sum(n * cost) AS cost
  FROM (SELECT order_id, product_id AS id, count(*) AS n FROM shop_order_items GROUP BY ALL) JOIN shop_products USING (id)
  GROUP BY order_id
) USING (order_id)
