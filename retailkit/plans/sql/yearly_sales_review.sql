WITH s AS (SELECT year_id, month_id, productline, country, sales FROM @clean_sales_remove),
months AS (
  SELECT year_id, month_id, sum(sales) AS r, row_number() OVER (PARTITION BY year_id ORDER BY sum(sales) DESC, month_id) AS k
  FROM s GROUP BY year_id, month_id
), november AS (
  SELECT year_id, productline, count(*) AS n, row_number() OVER (PARTITION BY year_id ORDER BY count(*) DESC, productline) AS k
  FROM s WHERE month_id = 11 GROUP BY year_id, productline
), uk AS (
  SELECT year_id, productline, sum(sales) AS r, row_number() OVER (PARTITION BY year_id ORDER BY sum(sales) DESC, productline) AS k
  FROM s WHERE country = 'UK' GROUP BY year_id, productline
)
SELECT y.year_id, y.revenue, y.order_lines, m.month_id AS best_month_id, m.r AS best_month_revenue,
       n.productline AS november_productline, n.n AS november_lines, u.productline AS uk_productline, u.r AS uk_revenue
FROM (SELECT year_id, sum(sales) AS revenue, count(*) AS order_lines FROM s GROUP BY year_id) y
JOIN months m ON m.year_id = y.year_id AND m.k = 1
LEFT JOIN november n ON n.year_id = y.year_id AND n.k = 1
LEFT JOIN uk u ON u.year_id = y.year_id AND u.k = 1
