-- All monthly measures in cents, so that later arithmetic is exact.
SELECT month_start, CAST(100 * sum(value) AS HUGEINT) AS value_cents, CAST(sum(item_rows) AS HUGEINT) AS item_rows,
       CAST(100 * sum(cost) AS HUGEINT) AS cost_cents
FROM @order_totals GROUP BY month_start
