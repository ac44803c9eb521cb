WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS m
  FROM shop_orders WHERE user_id IS NOT NULL
), labelled AS (
  SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS first_m FROM active
), counted AS (
  SELECT u.traffic_source, strftime(l.first_m, '%Y-%m') AS cohort_month,
         CAST((year(l.m) - year(l.first_m)) * 12 + month(l.m) - month(l.first_m) + 1 AS INTEGER) AS month_number,
         count(*) AS buyers
  FROM labelled l LEFT JOIN shop_users u ON u.id = l.user_id
  GROUP BY 1, 2, 3
)
SELECT traffic_source, cohort_month, month_number, buyers,
       CAST(buyers AS DOUBLE) / max(CASE WHEN month_number = 1 THEN buyers END)
         OVER (PARTITION BY traffic_source, cohort_month) AS retention
FROM counted
