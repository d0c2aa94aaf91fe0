, m AS (SELECT id, max(grade) AS max_grade FROM trimmed WHERE cohort = 'g1' GROUP BY id)
SELECT max_grade, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM g1) AS pct FROM m GROUP BY max_grade
