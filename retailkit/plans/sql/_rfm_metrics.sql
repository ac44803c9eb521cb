SELECT a.customer_id,
       CAST(date_diff('day', max(b.order_date), DATE '2024-01-01') AS INTEGER) AS r,
       count(DISTINCT b.order_id) AS f,
       CAST(sum(b.sales) AS DECIMAL(28,2)) AS m
FROM rfm_customers a JOIN rfm_purchases b ON a.customer_id = b.customer_id
GROUP BY a.customer_id
