WITH bounds AS (
  SELECT date_trunc('month', least(min(created_at), min(sold_at))) AS a, date_trunc('month', greatest(max(created_at), max(sold_at))) AS b
  FROM stock_units
), grid AS (
  SELECT c.product_category, CAST(m AS TIMESTAMP) AS m
  FROM (SELECT DISTINCT product_category FROM stock_units) c, (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m FROM bounds)
), ledger AS (
  SELECT g.m, g.product_category,
         count(*) FILTER (date_trunc('month', s.created_at) < g.m) - count(*) FILTER (date_trunc('month', s.sold_at) < g.m) AS opening,
         count(*) FILTER (date_trunc('month', s.created_at) = g.m) AS received,
         count(*) FILTER (date_trunc('month', s.sold_at) = g.m) AS sold,
         coalesce(sum(s.cost) FILTER (date_trunc('month', s.created_at) <= g.m), 0)
           - coalesce(sum(s.cost) FILTER (date_trunc('month', s.sold_at) <= g.m), 0) AS closing_cost
  FROM grid g JOIN stock_units s ON s.product_category = g.product_category
  GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS month_year, product_category, opening, received, sold,
       opening + received - sold AS closing, CAST(closing_cost AS DECIMAL(28,2)) AS closing_cost
FROM ledger
