SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
  CASE WHEN cost_cents = 0 THEN 0 ELSE
    CAST(sign(value_cents - cost_cents) * ((200 * abs(value_cents - cost_cents) + cost_cents) // (2 * cost_cents)) * 0.01 AS DECIMAL(38,2)) END AS profit_to_cost_ratio
FROM @month_totals WHERE cost_cents IS NOT NULL
