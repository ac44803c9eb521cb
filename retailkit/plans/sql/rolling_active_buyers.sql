WITH bought AS (
  SELECT DISTINCT user_id, CAST(created_at AS DATE) AS sold_on FROM shop_order_items
  WHERE status = 'completed' AND user_id IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY)) AS DATE) AS day FROM bought
)
SELECT day,
       count(DISTINCT user_id) FILTER (sold_on = day) AS buyers_1d,
       count(DISTINCT user_id) FILTER (sold_on > day - 7) AS buyers_7d,
       count(DISTINCT user_id) AS buyers_30d
FROM days LEFT JOIN bought ON sold_on BETWEEN day - 29 AND day
GROUP BY day
