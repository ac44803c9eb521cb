SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (
  SELECT quantile_cont(CAST(quantityordered AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(quantityordered AS DOUBLE), 0.75) AS q3
  FROM @typed_order_lines
)
