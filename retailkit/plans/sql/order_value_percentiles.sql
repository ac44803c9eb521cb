WITH v AS (
  SELECT year(o.created_at) AS y, i.value
  FROM (SELECT order_id, CAST(sum(sale_price) AS DOUBLE) AS value FROM @distinct_items
        WHERE status = 'completed' GROUP BY order_id) i
  JOIN shop_orders o USING (order_id) WHERE i.value IS NOT NULL
), q AS (
  SELECT y, count(*) AS n, quantile_cont(value, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS vs
  FROM (SELECT y, value FROM v UNION ALL SELECT NULL, value FROM v) GROUP BY y
)
SELECT CAST(y AS INTEGER) AS year, unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS percent, n AS orders, unnest(vs) AS order_value
FROM q
