WITH i AS (SELECT strftime(created_at, '%Y-%m') AS month_year, product_id AS id, status = 'returned' AS back FROM @distinct_items)
SELECT month_year, category, distribution_center_id, count(*) AS items, count(*) FILTER (back) AS returned,
       avg(CAST(back AS INTEGER)) AS return_rate
FROM i JOIN shop_products USING (id) GROUP BY ALL
