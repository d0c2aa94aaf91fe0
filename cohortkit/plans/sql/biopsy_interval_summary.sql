, g AS (
    SELECT id, biopsy_date, lag(biopsy_date) OVER (PARTITION BY id ORDER BY seq) AS a FROM trimmed WHERE cohort = 'g1'
), k AS (
    SELECT a, biopsy_date AS b,
        CASE WHEN CAST(a + to_years(year(biopsy_date) - year(a)) AS DATE) > biopsy_date
             THEN year(biopsy_date) - year(a) - 1 ELSE year(biopsy_date) - year(a) END AS k
    FROM g
), y AS (
    SELECT k + date_diff('day', CAST(a + to_years(k) AS DATE), b)
        / date_diff('day', CAST(a + to_years(k) AS DATE), CAST(a + to_years(k + 1) AS DATE)) AS years FROM k
)
SELECT quantile_cont(years, 0.5) AS median, quantile_cont(years, 0.25) AS q1, quantile_cont(years, 0.75) AS q3 FROM y
