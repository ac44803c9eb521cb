-- Raw order lines typed leniently: bad text becomes NULL.
SELECT
  CASE WHEN try_cast(trim(ordernumber) AS DECIMAL(38,6)) = floor(try_cast(trim(ordernumber) AS DECIMAL(38,6)))
       THEN try_cast(try_cast(trim(ordernumber) AS DECIMAL(38,6)) AS BIGINT) END AS ordernumber,
  try_cast(trim(quantityordered) AS DECIMAL(18,6)) AS quantityordered,
  try_cast(trim(priceeach) AS DECIMAL(18,2)) AS priceeach,
  CASE WHEN try_cast(trim(orderlinenumber) AS DECIMAL(38,6)) = floor(try_cast(trim(orderlinenumber) AS DECIMAL(38,6)))
       THEN try_cast(try_cast(trim(orderlinenumber) AS DECIMAL(38,6)) AS BIGINT) END AS orderlinenumber,
  try_cast(trim(sales) AS DECIMAL(18,2)) AS sales,
  CASE WHEN regexp_full_match(orderdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
       THEN try_strptime(orderdate, '%m/%d/%Y %H:%M') END AS orderdate,
  status, productline,
  try_cast(trim(msrp) AS DECIMAL(18,2)) AS msrp,
  productcode, customername, phone, addressline1, addressline2, city, state, postalcode,
  country, territory, contactfullname, dealsize
FROM order_lines_raw
