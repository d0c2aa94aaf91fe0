SELECT s.id,
    CAST((SELECT count(*) FROM family f WHERE f.id = s.id AND f.fam_hx IS NOT NULL) AS INTEGER) AS n_family,
    CAST((SELECT count(*) FROM biopsies b WHERE b.id = s.id AND (b.biopsy_date IS NOT NULL OR b.biopsy_origin IS NOT NULL
        OR b.biopsy_psa IS NOT NULL OR b.biopsy_vol IS NOT NULL OR b.grade IS NOT NULL OR b.pos_cores IS NOT NULL)) AS INTEGER) AS n_biopsies,
    CAST((SELECT count(*) FROM readings r WHERE r.id = s.id AND (r.closest_date IS NOT NULL OR r.closest_psa IS NOT NULL)) AS INTEGER) AS n_readings,
    CAST((SELECT count(*) FROM treatments t WHERE t.id = s.id AND (t.trt_date IS NOT NULL OR t.trt_mod IS NOT NULL)) AS INTEGER) AS n_treatments
FROM subjects s
