, f AS (
    SELECT * FROM treatment_rows t WHERE trt_date = (SELECT min(trt_date) FROM treatment_rows x WHERE x.id = t.id)
), w AS (
    SELECT trt_mod,
        date_diff('day', (SELECT max(b.biopsy_date) FROM biopsies b WHERE b.id = f.id AND b.origin_raw = 'biopsy_diagnostic'
                          AND b.biopsy_date < f.trt_date), f.trt_date) / 365.25 AS wait
    FROM f
)
SELECT trt_mod, count(wait) AS n, quantile_cont(wait, 0.5) AS median, min(wait) AS min, max(wait) AS max FROM w GROUP BY trt_mod
