SELECT CAST(date_trunc('day', a.created_at) AS TIMESTAMP) AS day, p.category, count(*) AS items,
       CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS revenue
FROM @distinct_items a JOIN shop_products p ON a.product_id = p.id
GROUP BY 1, 2
