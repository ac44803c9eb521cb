WITH i AS (
  SELECT user_id, sale_price, created_at, strftime(created_at, '%Y-%m') AS cohort_date,
         CAST((year(created_at) - year(first_purchase_date)) * 12 + month(created_at) - month(first_purchase_date) + 1 AS INTEGER) AS index
  FROM (SELECT *, min(created_at) OVER (PARTITION BY user_id) AS first_purchase_date FROM @cohort_base)
), a AS (SELECT cohort_date, index, count(DISTINCT user_id) AS cnt FROM i GROUP BY 1, 2)
SELECT cohort_date,
  sum(CASE WHEN index = 1 THEN cnt ELSE 0 END)::BIGINT AS m1, sum(CASE WHEN index = 2 THEN cnt ELSE 0 END)::BIGINT AS m2,
  sum(CASE WHEN index = 3 THEN cnt ELSE 0 END)::BIGINT AS m3, sum(CASE WHEN index = 4 THEN cnt ELSE 0 END)::BIGINT AS m4,
  sum(CASE WHEN index = 5 THEN cnt ELSE 0 END)::BIGINT AS m5, sum(CASE WHEN index = 6 THEN cnt ELSE 0 END)::BIGINT AS m6,
  sum(CASE WHEN index = 7 THEN cnt ELSE 0 END)::BIGINT AS m7, sum(CASE WHEN index = 8 THEN cnt ELSE 0 END)::BIGINT AS m8,
  sum(CASE WHEN index = 9 THEN cnt ELSE 0 END)::BIGINT AS m9, sum(CASE WHEN index = 10 THEN cnt ELSE 0 END)::BIGINT AS m10,
  sum(CASE WHEN index = 11 THEN cnt ELSE 0 END)::BIGINT AS m11, sum(CASE WHEN index = 12 THEN cnt ELSE 0 END)::BIGINT AS m12,
  sum(CASE WHEN index = 13 THEN cnt ELSE 0 END)::BIGINT AS m13
FROM a GROUP BY cohort_date
