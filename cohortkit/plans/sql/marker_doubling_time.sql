, v AS (
    SELECT id, biopsy_date AS date, biopsy_psa AS level FROM biopsies WHERE biopsy_date IS NOT NULL AND biopsy_psa > 0
    UNION
    SELECT id, closest_date, closest_psa FROM readings WHERE closest_date IS NOT NULL AND closest_psa > 0
), u AS (
    SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM treatments t WHERE t.id = v.id AND t.trt_date <= v.date)
), centred AS (
    SELECT *, ln(level) - avg(ln(level)) OVER (PARTITION BY id) AS y,
        (date_diff('day', DATE '2000-01-01', date) - avg(date_diff('day', DATE '2000-01-01', date)) OVER (PARTITION BY id)) / 365.25 AS x
    FROM u
), f AS (
    SELECT id, count(*) AS n, min(date) AS a, max(date) AS b,
        CASE WHEN min(date) < max(date) THEN sum(x * y) / sum(x * x) END AS raw
    FROM centred GROUP BY id
), s AS (SELECT *, CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS slope FROM f)
SELECT subjects.id, CAST(coalesce(n, 0) AS INTEGER) AS n_values, a AS first_date, b AS last_date, slope,
    CASE WHEN slope <> 0 THEN ln(2) / slope END AS doubling_years
FROM subjects LEFT JOIN s ON s.id = subjects.id
