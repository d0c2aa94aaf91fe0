, f AS (
    SELECT id, CASE WHEN count(*) = count(trt_date) THEN min(trt_date) END AS b
    FROM treatments WHERE id IN (SELECT id FROM g1) GROUP BY id
), s AS (
    SELECT id, CASE WHEN count(*) = count(biopsy_date) THEN min(biopsy_date) END AS a FROM trimmed WHERE cohort = 'g1' GROUP BY id
), k AS (
    SELECT s.a, f.b, CASE WHEN CAST(a + to_years(year(b) - year(a)) AS DATE) > b THEN year(b) - year(a) - 1 ELSE year(b) - year(a) END AS k
    FROM f JOIN s ON s.id = f.id
), y AS (
    SELECT k + date_diff('day', CAST(a + to_years(k) AS DATE), b)
        / date_diff('day', CAST(a + to_years(k) AS DATE), CAST(a + to_years(k + 1) AS DATE)) AS years FROM k
)
SELECT count(*) AS n_subjects, quantile_cont(years, 0.5) AS median, max(years) AS max, min(years) AS min FROM y WHERE years IS NOT NULL
