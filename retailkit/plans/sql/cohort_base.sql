SELECT * FROM @cohort_base
