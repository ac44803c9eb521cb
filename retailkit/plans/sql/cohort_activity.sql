SELECT * FROM @cohort_activity
