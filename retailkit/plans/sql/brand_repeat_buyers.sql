SELECT brand, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_share
FROM (
  SELECT p.brand, d.user_id, count(DISTINCT d.order_id) AS n
  FROM (SELECT DISTINCT id, user_id, product_id, order_id FROM shop_order_items
        WHERE status = 'completed' AND user_id IS NOT NULL) d
  JOIN shop_products p ON p.id = d.product_id
  GROUP BY 1, 2
) t
GROUP BY 1
