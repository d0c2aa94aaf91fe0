, g AS (
    SELECT id, row_no, cohort, biopsy_date,
        lag(biopsy_date) OVER (PARTITION BY id ORDER BY seq) AS prev_date
    FROM trimmed
), k AS (
    SELECT *, CASE WHEN CAST(prev_date + to_years(year(biopsy_date) - year(prev_date)) AS DATE) > biopsy_date
                   THEN year(biopsy_date) - year(prev_date) - 1 ELSE year(biopsy_date) - year(prev_date) END AS k
    FROM g
)
SELECT id, row_no, cohort, biopsy_date, prev_date,
    k + date_diff('day', CAST(prev_date + to_years(k) AS DATE), biopsy_date)
        / date_diff('day', CAST(prev_date + to_years(k) AS DATE), CAST(prev_date + to_years(k + 1) AS DATE)) AS gap_years
FROM k
