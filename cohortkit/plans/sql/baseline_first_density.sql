, b AS (
    SELECT CASE WHEN f.first_density < 0.15 THEN 'low' WHEN f.first_density >= 0.15 THEN 'high' END AS band
    FROM subjects s LEFT JOIN first_bx f ON f.id = s.id
)
SELECT band, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct FROM b GROUP BY band
