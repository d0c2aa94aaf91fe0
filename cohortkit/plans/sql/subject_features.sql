SELECT s.id, l.cohort,
    CAST((SELECT count(*) FROM biopsies b WHERE b.id = s.id AND (b.biopsy_date IS NOT NULL OR b.biopsy_origin IS NOT NULL
        OR b.biopsy_psa IS NOT NULL OR b.biopsy_vol IS NOT NULL OR b.grade IS NOT NULL OR b.pos_cores IS NOT NULL)) AS INTEGER) AS n_biopsies,
    fb.first_date, fb.first_psa, fb.first_cores, fb.first_density,
    CASE WHEN fb.first_density < 0.15 THEN 'low' WHEN fb.first_density >= 0.15 THEN 'high' END AS density_band,
    (SELECT max(grade) FROM biopsies b WHERE b.id = s.id) AS max_grade,
    EXISTS (SELECT 1 FROM family f WHERE f.id = s.id AND f.fam_hx IN ('son', 'sibling', 'brother', 'parent', 'father')) AS has_first_degree,
    EXISTS (SELECT 1 FROM family f WHERE f.id = s.id AND f.fam_hx IS NOT NULL) AS has_family_history,
    (SELECT min(trt_date) FROM treatments t WHERE t.id = s.id) AS first_trt_date
FROM subjects s JOIN labels l ON l.id = s.id LEFT JOIN first_bx fb ON fb.id = s.id
