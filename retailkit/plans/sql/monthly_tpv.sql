SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month, CAST(value_cents * 0.01 AS DECIMAL(38,2)) AS tpv FROM @month_totals
