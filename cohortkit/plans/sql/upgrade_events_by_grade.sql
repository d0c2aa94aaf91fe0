, d AS (
    SELECT grade, lag(grade) OVER (PARTITION BY id ORDER BY biopsy_date, row_no) AS prev_grade
    FROM biopsies WHERE biopsy_date IS NOT NULL
)
SELECT grade, count(*) AS n_events, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct
FROM d WHERE grade - prev_grade >= 1 GROUP BY grade
