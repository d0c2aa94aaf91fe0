, f AS (
    SELECT * FROM treatment_rows t WHERE trt_date = (SELECT min(trt_date) FROM treatment_rows x WHERE x.id = t.id)
)
SELECT trt_mod, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM subjects) AS pct FROM f GROUP BY trt_mod
