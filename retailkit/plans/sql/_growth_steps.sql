-- Each month beside the one before it.
SELECT *, lag(value_cents) OVER w AS value_before, lag(item_rows) OVER w AS rows_before
FROM @month_totals WINDOW w AS (ORDER BY month_start)
