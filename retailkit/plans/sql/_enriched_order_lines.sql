SELECT *,
  split_part(contactfullname, ' ', 2) AS contactlastname,
  split_part(contactfullname, ' ', 1) AS contactfirstname,
  CAST(quarter(orderdate) AS INTEGER) AS qtr_id,
  CAST(month(orderdate) AS INTEGER) AS month_id,
  CAST(year(orderdate) AS INTEGER) AS year_id
FROM @typed_order_lines
