SELECT b.category, b.price_band, count(*) AS products, CAST(coalesce(sum(s.items), 0) AS BIGINT) AS items,
       CAST(sum(s.revenue) AS DECIMAL(28,2)) AS revenue
FROM (
  SELECT p.id, p.category,
         CASE WHEN CAST(p.retail_price AS DOUBLE) <= c.q1 THEN 1
              WHEN CAST(p.retail_price AS DOUBLE) <= c.q2 THEN 2
              WHEN CAST(p.retail_price AS DOUBLE) <= c.q3 THEN 3 ELSE 4 END AS price_band
  FROM shop_products p
  JOIN (SELECT category,
               quantile_cont(CAST(retail_price AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(retail_price AS DOUBLE), 0.5) AS q2,
               quantile_cont(CAST(retail_price AS DOUBLE), 0.75) AS q3
        FROM shop_products GROUP BY category) c ON p.category = c.category
) b
LEFT JOIN (
  SELECT product_id, count(*) AS items, sum(sale_price) AS revenue
  FROM (SELECT DISTINCT id, product_id, sale_price FROM shop_order_items WHERE status = 'completed') d
  GROUP BY product_id
) s ON b.id = s.product_id
GROUP BY 1, 2
