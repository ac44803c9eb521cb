SELECT customer_id, r, f, m, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY r DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY f ASC NULLS LAST, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY m ASC NULLS LAST, customer_id) AS INTEGER) AS m_score
  FROM @rfm_metrics
)
