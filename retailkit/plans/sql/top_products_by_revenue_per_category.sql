SELECT * FROM (
  SELECT p.category, a.product_id, CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS revenue, count(*) AS items,
         CAST(rank() OVER (PARTITION BY p.category ORDER BY sum(a.sale_price) DESC NULLS LAST) AS INTEGER) AS rank
  FROM @distinct_items a JOIN shop_products p ON a.product_id = p.id
  WHERE a.status = 'completed'
  GROUP BY 1, 2
) WHERE rank <= 3
