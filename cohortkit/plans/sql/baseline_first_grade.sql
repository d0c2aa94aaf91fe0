SELECT first_grade, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct FROM labels GROUP BY first_grade
