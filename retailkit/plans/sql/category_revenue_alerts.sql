WITH joined AS (
  SELECT CAST(o.created_at AS DATE) AS day, p.category, i.sale_price
  FROM @distinct_items i JOIN shop_orders o USING (order_id) JOIN shop_products p ON p.id = i.product_id
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM joined
), revenues AS (
  SELECT d.day, c.category, coalesce(sum(j.sale_price), 0) AS revenue
  FROM days d CROSS JOIN (SELECT DISTINCT category FROM joined) c
  LEFT JOIN joined j ON j.day = d.day AND j.category = c.category
  GROUP BY ALL
), judged AS (
  SELECT a.day, a.category, a.revenue, avg(b.revenue) AS mean, stddev_samp(b.revenue) AS stddev
  FROM revenues a JOIN revenues b ON b.category = a.category AND b.day BETWEEN a.day - 90 AND a.day - 1
  GROUP BY ALL HAVING count(*) = 90
)
SELECT *, (revenue - mean) / stddev AS z_score FROM judged WHERE stddev > 0 AND abs(revenue - mean) > 3 * stddev
