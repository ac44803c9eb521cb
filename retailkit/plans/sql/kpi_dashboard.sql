SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
  CAST(value_cents * 0.01 AS DECIMAL(38,2)) AS tpv, CAST(item_rows AS BIGINT) AS tpo,
  CASE WHEN value_before IS NULL THEN '0%' WHEN value_before <> 0 THEN
    CAST(CAST(sign(100 * (value_cents - value_before)) * sign(value_before) * ((200 * abs(100 * (value_cents - value_before)) + abs(value_before)) // (2 * abs(value_before))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS revenue_growth,
  CASE WHEN rows_before IS NULL THEN '0%' WHEN rows_before <> 0 THEN
    CAST(CAST(sign(100 * (item_rows - rows_before)) * sign(rows_before) * ((200 * abs(100 * (item_rows - rows_before)) + abs(rows_before)) // (2 * abs(rows_before))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS order_growth,
  CAST(cost_cents * 0.01 AS DECIMAL(38,2)) AS total_cost, CAST((value_cents - cost_cents) * 0.01 AS DECIMAL(38,2)) AS total_profit,
  CASE WHEN cost_cents = 0 THEN 0 ELSE
    CAST(sign(value_cents - cost_cents) * ((200 * abs(value_cents - cost_cents) + cost_cents) // (2 * cost_cents)) * 0.01 AS DECIMAL(38,2)) END AS profit_to_cost_ratio
FROM (
  SELECT *, lag(value_cents) OVER w AS value_before, lag(item_rows) OVER w AS rows_before
  FROM @month_totals WHERE cost_cents IS NOT NULL WINDOW w AS (ORDER BY month_start)
)
