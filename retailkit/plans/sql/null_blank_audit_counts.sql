SELECT failed_column, null_rows, blank_rows, null_rows + blank_rows AS failed_rows
FROM (
  SELECT 'ordernumber' AS failed_column, count(*) FILTER (WHERE ordernumber IS NULL) AS null_rows, count(*) FILTER (WHERE ordernumber = '') AS blank_rows FROM order_lines_raw
  UNION ALL SELECT 'quantityordered', count(*) FILTER (WHERE quantityordered IS NULL), count(*) FILTER (WHERE quantityordered = '') FROM order_lines_raw
  UNION ALL SELECT 'priceeach', count(*) FILTER (WHERE priceeach IS NULL), count(*) FILTER (WHERE priceeach = '') FROM order_lines_raw
  UNION ALL SELECT 'orderlinenumber', count(*) FILTER (WHERE orderlinenumber IS NULL), count(*) FILTER (WHERE orderlinenumber = '') FROM order_lines_raw
  UNION ALL SELECT 'sales', count(*) FILTER (WHERE sales IS NULL), count(*) FILTER (WHERE sales = '') FROM order_lines_raw
  UNION ALL SELECT 'orderdate', count(*) FILTER (WHERE orderdate IS NULL), count(*) FILTER (WHERE orderdate = '') FROM order_lines_raw
)
