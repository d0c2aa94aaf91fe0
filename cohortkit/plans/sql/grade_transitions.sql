, d AS (
    SELECT id, row_no, biopsy_date, grade,
        lag(grade) OVER (PARTITION BY id ORDER BY biopsy_date, row_no) AS prev_grade,
        lag(biopsy_date) OVER (PARTITION BY id ORDER BY biopsy_date, row_no) AS prev_date
    FROM biopsies WHERE biopsy_date IS NOT NULL
)
SELECT id, row_no, biopsy_date, prev_grade, grade,
    CASE WHEN grade - prev_grade >= 1 THEN 'rise' WHEN grade IS NULL THEN 'current_null'
         WHEN prev_grade IS NULL THEN 'previous_null' ELSE 'no_rise' END AS kind,
    date_diff('day', prev_date, biopsy_date) / 365.25 AS years_since_prev
FROM d
