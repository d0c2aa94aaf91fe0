, p AS (
    SELECT id,
        CASE WHEN count(*) = count(biopsy_date) THEN min(biopsy_date) END AS a,
        CASE WHEN count(CASE WHEN grade <> 1 THEN 1 END) = count(CASE WHEN grade <> 1 THEN biopsy_date END)
             THEN min(CASE WHEN grade <> 1 THEN biopsy_date END) END AS b
    FROM trimmed WHERE cohort = 'g1' GROUP BY id
), k AS (
    SELECT *, CASE WHEN CAST(a + to_years(year(b) - year(a)) AS DATE) > b THEN year(b) - year(a) - 1 ELSE year(b) - year(a) END AS k FROM p
), y AS (
    SELECT k + date_diff('day', CAST(a + to_years(k) AS DATE), b)
        / date_diff('day', CAST(a + to_years(k) AS DATE), CAST(a + to_years(k + 1) AS DATE)) AS years FROM k
)
SELECT count(*) AS n_subjects, quantile_cont(years, 0.5) AS median, max(years) AS max, min(years) AS min
FROM y WHERE years IS NOT NULL AND years <> 0
