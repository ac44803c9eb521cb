SELECT cohort_date, index, count(DISTINCT user_id) AS cnt, CAST(sum(sale_price) AS DECIMAL(28,2)) AS revenue
FROM @cohort_index GROUP BY 1, 2
