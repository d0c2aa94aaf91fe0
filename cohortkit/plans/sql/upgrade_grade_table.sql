, m AS (
    SELECT id, CASE WHEN max(grade) = 1 THEN 1 ELSE min(CASE WHEN grade BETWEEN 2 AND 5 THEN grade END) END AS next_grade
    FROM trimmed WHERE cohort = 'g1' GROUP BY id
)
SELECT CAST(next_grade AS INTEGER) AS next_grade, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM g1) AS pct FROM m GROUP BY next_grade
