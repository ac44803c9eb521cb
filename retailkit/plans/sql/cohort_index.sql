SELECT * FROM @cohort_index
