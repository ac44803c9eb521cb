SELECT country, year, lines, refund_lines, gross_sales, refunds,
       CASE WHEN gross_sales > 0 THEN CAST(refunds AS DOUBLE) / CAST(gross_sales AS DOUBLE) END AS refund_share
FROM (
  SELECT c.country, CAST(year(p.order_date) AS INTEGER) AS year, count(*) AS lines,
         count(*) FILTER (WHERE p.sales < 0) AS refund_lines,
         CAST(coalesce(sum(p.sales) FILTER (WHERE p.sales > 0), 0) AS DECIMAL(28,2)) AS gross_sales,
         CAST(coalesce(sum(-p.sales) FILTER (WHERE p.sales < 0), 0) AS DECIMAL(28,2)) AS refunds
  FROM (SELECT DISTINCT ON (order_id, line_number) * FROM rfm_purchases WHERE customer_id IS NOT NULL) p
  JOIN rfm_customers c ON c.customer_id = p.customer_id
  GROUP BY 1, 2
) t
