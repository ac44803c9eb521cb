SELECT t.* FROM @typed_order_lines t, @quantity_fences f
WHERE CAST(t.quantityordered AS DOUBLE) < f.lower_bound OR CAST(t.quantityordered AS DOUBLE) > f.upper_bound
