, c AS (
    SELECT id, count(*) AS n FROM trimmed
    WHERE cohort = 'g1' AND (biopsy_date IS NOT NULL OR biopsy_origin IS NOT NULL OR biopsy_psa IS NOT NULL
        OR biopsy_vol IS NOT NULL OR grade IS NOT NULL OR pos_cores IS NOT NULL)
    GROUP BY id
)
SELECT quantile_cont(n, 0.5) AS median, CAST(max(n) AS INTEGER) AS max, CAST(min(n) AS INTEGER) AS min FROM c
