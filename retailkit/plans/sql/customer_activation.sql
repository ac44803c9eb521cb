SELECT strftime(c.signup_date, '%Y-%m') AS signup_month, count(*) AS customers,
       count(p.first_date) AS buyers, CAST(count(p.first_date) AS DOUBLE) / count(*) AS activation_rate,
       avg(date_diff('day', c.signup_date, p.first_date)) AS avg_days_to_first_purchase
FROM rfm_customers c
LEFT JOIN (SELECT customer_id, min(order_date) AS first_date FROM rfm_purchases
           WHERE customer_id IS NOT NULL GROUP BY 1) p ON c.customer_id = p.customer_id
GROUP BY 1
