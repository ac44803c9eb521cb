WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS m
  FROM shop_orders WHERE user_id IS NOT NULL
), steps AS (
  SELECT user_id, m,
         lag(m) OVER (PARTITION BY user_id ORDER BY m) AS prev,
         lead(m) OVER (PARTITION BY user_id ORDER BY m) AS nxt
  FROM active
), entered AS (
  SELECT m, count(*) AS active_buyers,
         count(*) FILTER (WHERE prev IS NULL) AS new_buyers,
         count(*) FILTER (WHERE prev = m - INTERVAL 1 MONTH) AS retained_buyers,
         count(*) FILTER (WHERE prev < m - INTERVAL 1 MONTH) AS reactivated_buyers
  FROM steps GROUP BY m
), churned AS (
  SELECT (m + INTERVAL 1 MONTH)::DATE AS m, count(*) AS churned_buyers
  FROM steps WHERE nxt IS NULL OR nxt > m + INTERVAL 1 MONTH GROUP BY 1
)
SELECT strftime(e.m, '%Y-%m') AS month_year, e.active_buyers, e.new_buyers, e.retained_buyers,
       e.reactivated_buyers, coalesce(c.churned_buyers, 0) AS churned_buyers
FROM entered e LEFT JOIN churned c ON e.m = c.m
