, b AS (
    SELECT * FROM biopsies WHERE biopsy_date IS NOT NULL OR biopsy_origin IS NOT NULL OR biopsy_psa IS NOT NULL
        OR biopsy_vol IS NOT NULL OR grade IS NOT NULL OR pos_cores IS NOT NULL
), m AS (
    SELECT b.*, r.closest_date, r.closest_psa, coalesce(b.biopsy_psa, r.closest_psa) AS marker,
        row_number() OVER (PARTITION BY b.row_no ORDER BY r.closest_date DESC NULLS LAST, r.row_no) AS k
    FROM b LEFT JOIN readings r ON r.id = b.id AND r.closest_date <= b.biopsy_date AND r.closest_psa IS NOT NULL
)
SELECT id, row_no, biopsy_date, closest_date AS reading_date, closest_psa AS reading_psa,
    CAST(date_diff('day', closest_date, biopsy_date) AS INTEGER) AS days_before, marker,
    CASE WHEN biopsy_psa IS NOT NULL THEN 'biopsy' WHEN marker IS NOT NULL THEN 'reading' END AS marker_source,
    CASE WHEN biopsy_vol <> 0 THEN marker / biopsy_vol WHEN biopsy_vol = 0 AND marker > 0 THEN 'Infinity'::DOUBLE END AS density
FROM m WHERE k = 1
