SELECT * FROM (
  SELECT e.* REPLACE (
    CASE WHEN CAST(e.quantityordered AS DOUBLE) < f.lower_bound OR CAST(e.quantityordered AS DOUBLE) > f.upper_bound
         THEN CAST(m.mean AS DECIMAL(18,6)) ELSE e.quantityordered END AS quantityordered)
  FROM @enriched_order_lines e, @quantity_fences f,
       (SELECT round(avg(quantityordered), 6) AS mean FROM @typed_order_lines) m
)
WHERE ordernumber IS NOT NULL AND quantityordered IS NOT NULL AND priceeach IS NOT NULL
  AND orderlinenumber IS NOT NULL AND sales IS NOT NULL AND orderdate IS NOT NULL
  AND status IS NOT NULL AND productline IS NOT NULL AND msrp IS NOT NULL
  AND productcode IS NOT NULL AND customername IS NOT NULL AND phone IS NOT NULL
  AND addressline1 IS NOT NULL AND addressline2 IS NOT NULL AND city IS NOT NULL
  AND state IS NOT NULL AND postalcode IS NOT NULL AND country IS NOT NULL
  AND territory IS NOT NULL AND contactfullname IS NOT NULL AND dealsize IS NOT NULL
