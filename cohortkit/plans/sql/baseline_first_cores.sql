SELECT f.first_cores, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct
FROM subjects s LEFT JOIN first_bx f ON f.id = s.id GROUP BY f.first_cores
