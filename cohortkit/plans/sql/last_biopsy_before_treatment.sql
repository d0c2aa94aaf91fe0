, f AS (
    SELECT id, min(trt_date) AS first_trt_date FROM treatments WHERE trt_date IS NOT NULL GROUP BY id
), l AS (
    SELECT f.id, f.first_trt_date,
        (SELECT max(b.biopsy_date) FROM biopsies b WHERE b.id = f.id AND b.biopsy_date < f.first_trt_date) AS last_biopsy_date
    FROM f
), k AS (
    SELECT *, CASE WHEN CAST(last_biopsy_date + to_years(year(first_trt_date) - year(last_biopsy_date)) AS DATE) > first_trt_date
                   THEN year(first_trt_date) - year(last_biopsy_date) - 1 ELSE year(first_trt_date) - year(last_biopsy_date) END AS k
    FROM l
)
SELECT id, first_trt_date, last_biopsy_date,
    k + date_diff('day', CAST(last_biopsy_date + to_years(k) AS DATE), first_trt_date)
        / date_diff('day', CAST(last_biopsy_date + to_years(k) AS DATE), CAST(last_biopsy_date + to_years(k + 1) AS DATE)) AS wait_years
FROM k
