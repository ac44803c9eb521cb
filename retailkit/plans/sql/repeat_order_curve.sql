WITH numbered AS (
  SELECT user_id, CAST(created_at AS DATE) AS ordered_on, row_number() OVER (PARTITION BY user_id ORDER BY created_at) AS nth
  FROM shop_orders WHERE user_id IS NOT NULL
), buyers AS (
  SELECT a.ordered_on AS first_on, b.ordered_on IS NOT NULL AS again,
         coalesce(b.ordered_on, (SELECT CAST(max(created_at) AS DATE) FROM shop_orders)) - a.ordered_on AS waited
  FROM numbered a LEFT JOIN numbered b ON b.user_id = a.user_id AND b.nth = 2
  WHERE a.nth = 1
), steps AS (
  SELECT year(e.first_on) AS first_year, e.waited AS day,
         (SELECT count(*) FROM buyers o WHERE year(o.first_on) = year(e.first_on) AND o.waited >= e.waited) AS at_risk,
         count(*) AS reordered
  FROM buyers e WHERE e.again GROUP BY 1, 2, 3
)
SELECT first_year, day, at_risk, reordered,
       1 - product(1 - reordered / at_risk) OVER (PARTITION BY first_year ORDER BY day) AS reorder_share
FROM steps
