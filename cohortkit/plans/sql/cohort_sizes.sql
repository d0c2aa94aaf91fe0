SELECT cohort, count(DISTINCT id) AS n_subjects FROM labels GROUP BY cohort
UNION ALL
SELECT 'all', count(DISTINCT id) FROM labels
