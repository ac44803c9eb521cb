SELECT cohort_date,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m1) * ((2 * abs(10000 * m1 - 10000 * m1) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m1,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m2) * ((2 * abs(10000 * m1 - 10000 * m2) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m2,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m3) * ((2 * abs(10000 * m1 - 10000 * m3) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m3,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m4) * ((2 * abs(10000 * m1 - 10000 * m4) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m4,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m5) * ((2 * abs(10000 * m1 - 10000 * m5) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m5,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m6) * ((2 * abs(10000 * m1 - 10000 * m6) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m6,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m7) * ((2 * abs(10000 * m1 - 10000 * m7) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m7,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m8) * ((2 * abs(10000 * m1 - 10000 * m8) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m8,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m9) * ((2 * abs(10000 * m1 - 10000 * m9) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m9,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m10) * ((2 * abs(10000 * m1 - 10000 * m10) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m10,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m11) * ((2 * abs(10000 * m1 - 10000 * m11) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m11,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m12) * ((2 * abs(10000 * m1 - 10000 * m12) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m12,
  CASE WHEN m1 = 0 THEN NULL ELSE CAST(CAST(sign(10000 * m1 - 10000 * m13) * ((2 * abs(10000 * m1 - 10000 * m13) + m1) // (2 * m1)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS m13
FROM @cohort_matrix
