SELECT * FROM (
  SELECT t.*, s.avg, s.stddev,
         (CAST(t.quantityordered AS DOUBLE) - s.avg) / nullif(s.stddev, 0) AS z_score
  FROM @typed_order_lines t,
       (SELECT avg(CAST(quantityordered AS DOUBLE)) AS avg, stddev_samp(CAST(quantityordered AS DOUBLE)) AS stddev
        FROM @typed_order_lines) s
) WHERE abs(z_score) > 3
