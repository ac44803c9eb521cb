WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS m
  FROM shop_orders WHERE user_id IS NOT NULL
), steps AS (
  SELECT a.user_id, u.country, a.m,
         lag(a.m) OVER (PARTITION BY a.user_id ORDER BY a.m) AS prev,
         lead(a.m) OVER (PARTITION BY a.user_id ORDER BY a.m) AS nxt
  FROM active a LEFT JOIN shop_users u ON u.id = a.user_id
), entered AS (
  SELECT country, m, count(*) AS active_buyers,
         count(*) FILTER (WHERE prev IS NULL) AS new_buyers,
         count(*) FILTER (WHERE prev = m - INTERVAL 1 MONTH) AS retained_buyers,
         count(*) FILTER (WHERE prev < m - INTERVAL 1 MONTH) AS reactivated_buyers
  FROM steps GROUP BY country, m
), churned AS (
  SELECT country, (m + INTERVAL 1 MONTH)::DATE AS m, count(*) AS churned_buyers
  FROM steps WHERE nxt IS NULL OR nxt > m + INTERVAL 1 MONTH GROUP BY 1, 2
)
SELECT e.country, strftime(e.m, '%Y-%m') AS month_year, e.active_buyers, e.new_buyers,
       e.retained_buyers, e.reactivated_buyers, coalesce(c.churned_buyers, 0) AS churned_buyers
FROM entered e LEFT JOIN churned c ON e.m = c.m AND e.country IS NOT DISTINCT FROM c.country
