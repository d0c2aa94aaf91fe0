, f AS (
    SELECT s.id, EXISTS (SELECT 1 FROM family x WHERE x.id = s.id AND x.fam_hx IN ('son', 'sibling', 'brother', 'parent', 'father')) AS has_first_degree
    FROM subjects s
)
SELECT has_first_degree, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct FROM f GROUP BY has_first_degree
