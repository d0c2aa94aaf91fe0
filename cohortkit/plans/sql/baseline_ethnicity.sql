SELECT eth, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct FROM subjects GROUP BY eth
