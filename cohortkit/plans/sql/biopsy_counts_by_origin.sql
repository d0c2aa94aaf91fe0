, c AS (
    SELECT id, origin_raw AS origin, count(*) AS n FROM biopsies
    WHERE biopsy_date IS NOT NULL AND origin_raw IS NOT NULL GROUP BY id, origin_raw
)
SELECT origin, count(*) AS n_subjects, quantile_cont(n, 0.5) AS median, max(n) AS max, min(n) AS min FROM c GROUP BY origin
