WITH wide AS (
  PIVOT (SELECT cohort_date, 'm' || index AS month_number, cnt FROM @cohort_activity)
  ON month_number IN ('m1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12', 'm13')
  USING sum(cnt) GROUP BY cohort_date
)
SELECT cohort_date, CAST(coalesce(COLUMNS(* EXCLUDE cohort_date), 0) AS BIGINT) FROM wide
