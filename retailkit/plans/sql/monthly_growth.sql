SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
  CASE WHEN value_before IS NULL THEN '0%' WHEN value_before <> 0 THEN
    CAST(CAST(sign(100 * (value_cents - value_before)) * sign(value_before) * ((200 * abs(100 * (value_cents - value_before)) + abs(value_before)) // (2 * abs(value_before))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS revenue_growth,
  CASE WHEN rows_before IS NULL THEN '0%' WHEN rows_before <> 0 THEN
    CAST(CAST(sign(100 * (item_rows - rows_before)) * sign(rows_before) * ((200 * abs(100 * (item_rows - rows_before)) + abs(rows_before)) // (2 * abs(rows_before))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS order_growth
FROM @growth_steps
