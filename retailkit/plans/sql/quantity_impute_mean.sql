SELECT t.* REPLACE (
  CASE WHEN CAST(t.quantityordered AS DOUBLE) < f.lower_bound OR CAST(t.quantityordered AS DOUBLE) > f.upper_bound
       THEN CAST(m.mean AS DECIMAL(18,6)) ELSE t.quantityordered END AS quantityordered)
FROM @typed_order_lines t, @quantity_fences f,
     (SELECT round(avg(quantityordered), 6) AS mean FROM @typed_order_lines) m
