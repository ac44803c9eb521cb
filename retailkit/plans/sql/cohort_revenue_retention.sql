SELECT cohort_date,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m1) * ((2 * abs(CAST(m1 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m1,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m2) * ((2 * abs(CAST(m2 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m2,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m3) * ((2 * abs(CAST(m3 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m3,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m4) * ((2 * abs(CAST(m4 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m4,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m5) * ((2 * abs(CAST(m5 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m5,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m6) * ((2 * abs(CAST(m6 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m6,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m7) * ((2 * abs(CAST(m7 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m7,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m8) * ((2 * abs(CAST(m8 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m8,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m9) * ((2 * abs(CAST(m9 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m9,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m10) * ((2 * abs(CAST(m10 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m10,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m11) * ((2 * abs(CAST(m11 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m11,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m12) * ((2 * abs(CAST(m12 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m12,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(m13) * ((2 * abs(CAST(m13 * 1000000 AS HUGEINT)) + CAST(m1 * 100 AS HUGEINT)) // (2 * CAST(m1 * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m13
FROM (SELECT cohort_date, sum(CASE WHEN index = 1 THEN coalesce(revenue, 0) ELSE 0 END) AS m1, sum(CASE WHEN index = 2 THEN coalesce(revenue, 0) ELSE 0 END) AS m2, sum(CASE WHEN index = 3 THEN coalesce(revenue, 0) ELSE 0 END) AS m3, sum(CASE WHEN index = 4 THEN coalesce(revenue, 0) ELSE 0 END) AS m4, sum(CASE WHEN index = 5 THEN coalesce(revenue, 0) ELSE 0 END) AS m5, sum(CASE WHEN index = 6 THEN coalesce(revenue, 0) ELSE 0 END) AS m6, sum(CASE WHEN index = 7 THEN coalesce(revenue, 0) ELSE 0 END) AS m7, sum(CASE WHEN index = 8 THEN coalesce(revenue, 0) ELSE 0 END) AS m8, sum(CASE WHEN index = 9 THEN coalesce(revenue, 0) ELSE 0 END) AS m9, sum(CASE WHEN index = 10 THEN coalesce(revenue, 0) ELSE 0 END) AS m10, sum(CASE WHEN index = 11 THEN coalesce(revenue, 0) ELSE 0 END) AS m11, sum(CASE WHEN index = 12 THEN coalesce(revenue, 0) ELSE 0 END) AS m12, sum(CASE WHEN index = 13 THEN coalesce(revenue, 0) ELSE 0 END) AS m13 FROM @cohort_activity GROUP BY cohort_date)
