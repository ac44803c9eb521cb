SELECT a.cohort_date, a.index,
  CAST(sum(a.revenue) OVER (PARTITION BY a.cohort_date ORDER BY a.index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_revenue,
  CAST(CASE WHEN m.m1 = 0 THEN NULL ELSE
     sign(sum(a.revenue) OVER w) * ((2 * abs(CAST(sum(a.revenue) OVER w * 100 AS HUGEINT)) + m.m1) // (2 * m.m1)) * 0.01 END AS DECIMAL(28,2)) AS revenue_per_user
FROM @cohort_activity a JOIN @cohort_matrix m ON a.cohort_date = m.cohort_date
WHERE a.index BETWEEN 1 AND 13
WINDOW w AS (PARTITION BY a.cohort_date ORDER BY a.index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
