SELECT strftime(a.created_at, '%Y-%m') AS month_year, p.category, count(*) AS items,
       CAST(sum(a.sale_price) AS DECIMAL(28,2)) AS sales, CAST(sum(p.cost) AS DECIMAL(28,2)) AS cost,
       CAST(sum(a.sale_price - p.cost) AS DECIMAL(28,2)) AS profit
FROM shop_order_items a JOIN shop_products p ON a.product_id = p.id
GROUP BY 1, 2
