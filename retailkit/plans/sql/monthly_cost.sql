SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month, CAST(cost_cents * 0.01 AS DECIMAL(38,2)) AS total_cost
FROM @month_totals WHERE cost_cents IS NOT NULL
