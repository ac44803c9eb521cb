SELECT strftime(a.created_at, '%Y-%m') AS month_year, p.category, count(*) AS items,
       count(*) FILTER (WHERE a.status = 'returned') AS returned,
       CAST(count(*) FILTER (WHERE a.status = 'returned') AS DOUBLE) / count(*) AS return_rate
FROM @distinct_items a JOIN shop_products p ON a.product_id = p.id
GROUP BY 1, 2
