SELECT r.*, c.failed_column
FROM order_lines_raw r
JOIN (VALUES ('ordernumber'), ('quantityordered'), ('priceeach'), ('orderlinenumber'), ('sales'), ('orderdate')) c(failed_column)
  ON (CASE c.failed_column
        WHEN 'ordernumber' THEN r.ordernumber WHEN 'quantityordered' THEN r.quantityordered
        WHEN 'priceeach' THEN r.priceeach WHEN 'orderlinenumber' THEN r.orderlinenumber
        WHEN 'sales' THEN r.sales ELSE r.orderdate END) IS NULL
  OR (CASE c.failed_column
        WHEN 'ordernumber' THEN r.ordernumber WHEN 'quantityordered' THEN r.quantityordered
        WHEN 'priceeach' THEN r.priceeach WHEN 'orderlinenumber' THEN r.orderlinenumber
        WHEN 'sales' THEN r.sales ELSE r.orderdate END) = ''
