SELECT * FROM @cohort_matrix
