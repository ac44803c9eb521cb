WITH per_month AS (
  SELECT user_id, date_trunc('month', created_at)::DATE AS m, count(*) AS n,
         sum(num_of_item) AS items, count(num_of_item) AS stated
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1, 2
), labelled AS (
  SELECT *, min(m) OVER (PARTITION BY user_id) AS first_m FROM per_month
)
SELECT strftime(first_m, '%Y-%m') AS cohort_month,
       CAST((year(m) - year(first_m)) * 12 + month(m) - month(first_m) + 1 AS INTEGER) AS month_number,
       count(*) AS buyers, CAST(sum(n) AS BIGINT) AS orders,
       CASE WHEN sum(stated) > 0 THEN CAST(sum(items) AS DOUBLE) / sum(stated) END AS items_per_order
FROM labelled
GROUP BY 1, 2
