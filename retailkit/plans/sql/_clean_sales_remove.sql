SELECT e.*
FROM @enriched_order_lines e, @quantity_fences f
WHERE NOT coalesce(CAST(e.quantityordered AS DOUBLE) < f.lower_bound OR CAST(e.quantityordered AS DOUBLE) > f.upper_bound, false)
  AND e.ordernumber IS NOT NULL AND e.quantityordered IS NOT NULL AND e.priceeach IS NOT NULL
  AND e.orderlinenumber IS NOT NULL AND e.sales IS NOT NULL AND e.orderdate IS NOT NULL
  AND e.status IS NOT NULL AND e.productline IS NOT NULL AND e.msrp IS NOT NULL
  AND e.productcode IS NOT NULL AND e.customername IS NOT NULL AND e.phone IS NOT NULL
  AND e.addressline1 IS NOT NULL AND e.addressline2 IS NOT NULL AND e.city IS NOT NULL
  AND e.state IS NOT NULL AND e.postalcode IS NOT NULL AND e.country IS NOT NULL
  AND e.territory IS NOT NULL AND e.contactfullname IS NOT NULL AND e.dealsize IS NOT NULL
