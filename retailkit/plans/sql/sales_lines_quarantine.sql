SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN ordernumber IS NULL OR ordernumber = '' THEN 'ordernumber:missing' WHEN (CASE WHEN try_cast(trim(ordernumber) AS DECIMAL(38,6)) = floor(try_cast(trim(ordernumber) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(ordernumber) AS DECIMAL(38,6)) AS BIGINT) END) IS NULL THEN 'ordernumber:invalid' END,
    CASE WHEN quantityordered IS NULL OR quantityordered = '' THEN 'quantityordered:missing' WHEN (try_cast(trim(quantityordered) AS DECIMAL(18,6))) IS NULL THEN 'quantityordered:invalid' END,
    CASE WHEN priceeach IS NULL OR priceeach = '' THEN 'priceeach:missing' WHEN (try_cast(trim(priceeach) AS DECIMAL(18,2))) IS NULL THEN 'priceeach:invalid' END,
    CASE WHEN orderlinenumber IS NULL OR orderlinenumber = '' THEN 'orderlinenumber:missing' WHEN (CASE WHEN try_cast(trim(orderlinenumber) AS DECIMAL(38,6)) = floor(try_cast(trim(orderlinenumber) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(orderlinenumber) AS DECIMAL(38,6)) AS BIGINT) END) IS NULL THEN 'orderlinenumber:invalid' END,
    CASE WHEN sales IS NULL OR sales = '' THEN 'sales:missing' WHEN (try_cast(trim(sales) AS DECIMAL(18,2))) IS NULL THEN 'sales:invalid' END,
    CASE WHEN orderdate IS NULL OR orderdate = '' THEN 'orderdate:missing' WHEN (CASE WHEN regexp_full_match(orderdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(orderdate, '%m/%d/%Y %H:%M') END) IS NULL THEN 'orderdate:invalid' END,
    CASE WHEN msrp IS NULL OR msrp = '' THEN 'msrp:missing' WHEN (try_cast(trim(msrp) AS DECIMAL(18,2))) IS NULL THEN 'msrp:invalid' END,
    CASE WHEN status IS NULL THEN 'status:missing' END,
    CASE WHEN productline IS NULL THEN 'productline:missing' END,
    CASE WHEN productcode IS NULL THEN 'productcode:missing' END,
    CASE WHEN customername IS NULL THEN 'customername:missing' END,
    CASE WHEN phone IS NULL THEN 'phone:missing' END,
    CASE WHEN addressline1 IS NULL THEN 'addressline1:missing' END,
    CASE WHEN addressline2 IS NULL THEN 'addressline2:missing' END,
    CASE WHEN city IS NULL THEN 'city:missing' END,
    CASE WHEN state IS NULL THEN 'state:missing' END,
    CASE WHEN postalcode IS NULL THEN 'postalcode:missing' END,
    CASE WHEN country IS NULL THEN 'country:missing' END,
    CASE WHEN territory IS NULL THEN 'territory:missing' END,
    CASE WHEN contactfullname IS NULL THEN 'contactfullname:missing' END,
    CASE WHEN dealsize IS NULL THEN 'dealsize:missing' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines_raw
) WHERE len(reasons) > 0
