SELECT p.distribution_center_id, strftime(o.created_at, '%Y-%m') AS month_year,
       count(*) AS items, count(i.shipped_at) AS shipped,
       avg(epoch_us(i.shipped_at) - epoch_us(o.created_at)) / 3600000000.0 AS hours_to_ship
FROM (SELECT DISTINCT id, order_id, product_id, shipped_at FROM shop_order_items) i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_products p ON i.product_id = p.id
GROUP BY 1, 2
