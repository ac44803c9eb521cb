WITH bought AS (FROM @cohort_base), started AS (
  SELECT user_id, min(created_at) AS first_time FROM bought GROUP BY user_id
)
SELECT user_id, sale_price, created_at, strftime(first_time, '%Y-%m') AS cohort_date,
       CAST(date_diff('month', first_time, created_at) + 1 AS INTEGER) AS index
FROM bought JOIN started USING (user_id)
