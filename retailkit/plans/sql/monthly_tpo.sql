SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month, CAST(item_rows AS BIGINT) AS tpo FROM @month_totals
