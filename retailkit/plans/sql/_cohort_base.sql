SELECT order_id, i.product_id, o.num_of_item, o.user_id,
       CASE WHEN count(i.sale_price) = count(*) THEN min(i.sale_price) END AS sale_price, o.created_at
FROM shop_orders o JOIN shop_order_items i USING (order_id)
WHERE o.num_of_item >= 1 AND i.user_id = o.user_id
  AND o.user_id IN (SELECT id FROM shop_users) AND i.product_id IN (SELECT id FROM shop_products)
GROUP BY order_id, i.product_id, o.num_of_item, o.user_id, o.created_at
