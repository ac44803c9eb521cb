WITH m AS (
  SELECT customername,
         CAST(date_diff('day', max(CAST(orderdate AS DATE)), DATE '2005-06-01') AS INTEGER) AS r,
         count(DISTINCT ordernumber) AS f,
         CAST(sum(sales) AS DECIMAL(28,2)) AS m
  FROM @clean_sales_remove
  GROUP BY customername
), s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY r DESC NULLS FIRST, customername COLLATE "binary") AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY f ASC NULLS LAST, customername COLLATE "binary") AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY m ASC NULLS LAST, customername COLLATE "binary") AS INTEGER) AS m_score
  FROM m
)
SELECT customername, r, f, m, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM s
