SELECT id, cohort, first_grade, n_trimmed FROM labels
