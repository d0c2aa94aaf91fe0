, file AS (
    SELECT id, age_dx, eth, EXISTS (SELECT 1 FROM family f WHERE f.id = s.id AND f.fam_hx IS NOT NULL) AS has_family_history, last_fu, fu_years
    FROM subjects s
), counted AS (
    SELECT id, m, bit_count(m) AS size,
        concat_ws('+', CASE WHEN m & 1 > 0 THEN 'age_dx' END, CASE WHEN m & 2 > 0 THEN 'eth' END,
            CASE WHEN m & 4 > 0 THEN 'has_family_history' END, CASE WHEN m & 8 > 0 THEN 'last_fu' END,
            CASE WHEN m & 16 > 0 THEN 'fu_years' END) AS names,
        count(*) OVER (PARTITION BY m, CASE WHEN m & 1 > 0 THEN age_dx END, CASE WHEN m & 2 > 0 THEN eth END,
            CASE WHEN m & 4 > 0 THEN has_family_history END, CASE WHEN m & 8 > 0 THEN last_fu END,
            CASE WHEN m & 16 > 0 THEN fu_years END) AS n
    FROM file, (SELECT CAST(range AS INTEGER) AS m FROM range(1, 32))
), smallest AS (
    SELECT id, CAST(min(size) FILTER (n = 1) AS INTEGER) AS n_fields, max(n) FILTER (m = 31) AS n_alike FROM counted GROUP BY id
)
SELECT id, n_fields,
    coalesce((SELECT list(names ORDER BY names) FROM counted c WHERE c.id = s.id AND c.n = 1 AND c.size = s.n_fields), []) AS field_sets,
    n_alike
FROM smallest s
