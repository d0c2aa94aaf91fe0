, e AS (
    SELECT id, 'biopsy' AS kind, biopsy_date AS event_date, biopsy_origin AS label, biopsy_psa AS marker, biopsy_vol, grade, pos_cores
    FROM biopsies WHERE biopsy_date IS NOT NULL OR biopsy_origin IS NOT NULL OR biopsy_psa IS NOT NULL
        OR biopsy_vol IS NOT NULL OR grade IS NOT NULL OR pos_cores IS NOT NULL
    UNION
    SELECT id, 'reading', closest_date, NULL, closest_psa, NULL, NULL, NULL FROM readings
    WHERE closest_date IS NOT NULL OR closest_psa IS NOT NULL
    UNION
    SELECT id, 'treatment', trt_date, trt_mod, NULL, NULL, NULL, NULL FROM treatments
    WHERE trt_date IS NOT NULL OR trt_mod IS NOT NULL
    UNION
    SELECT id, 'last_contact', last_fu, last_fu_origin, NULL, NULL, NULL, NULL FROM subjects WHERE last_fu IS NOT NULL
), f AS (SELECT id, min(biopsy_date) AS a FROM biopsies GROUP BY id
), k AS (
    SELECT e.*, a, year(event_date) - year(a)
        - CASE WHEN CAST(a + to_years(year(event_date) - year(a)) AS DATE) > event_date THEN 1 ELSE 0 END AS k
    FROM e LEFT JOIN f ON f.id = e.id
)
SELECT id, kind, event_date, label, marker, biopsy_vol, grade, pos_cores,
    k + date_diff('day', CAST(a + to_years(k) AS DATE), event_date)
        / date_diff('day', CAST(a + to_years(k) AS DATE), CAST(a + to_years(k + 1) AS DATE)) AS years
FROM k
