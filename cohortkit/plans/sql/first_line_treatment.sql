, m AS (
    SELECT s.id,
        (SELECT trt_mod FROM treatments t WHERE t.id = s.id AND t.seq = 1) AS first_mod,
        (SELECT trt_mod FROM treatments t WHERE t.id = s.id AND t.seq = 2) AS second_mod,
        EXISTS (SELECT 1 FROM treatments t WHERE t.id = s.id AND (t.trt_date IS NOT NULL OR t.trt_mod IS NOT NULL)) AS treated
    FROM subjects s
)
SELECT id, first_mod, second_mod,
    CASE WHEN first_mod = 'lhrh' AND second_mod = 'rt' THEN 'rt'
         WHEN first_mod = 'lhrh' AND second_mod = 'rp' THEN 'rp'
         WHEN NOT treated THEN 'no_treat' ELSE first_mod END AS first_line
FROM m
