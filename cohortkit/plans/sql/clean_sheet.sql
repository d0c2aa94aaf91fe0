SELECT row_no, site, export_file, id, age_dx, fam_hx, eth, last_fu, last_fu_origin, fu_years, biopsy_date, biopsy_origin,
    biopsy_psa, closest_date, closest_psa, biopsy_vol, grade, pos_cores, trt_date, trt_mod
FROM clean
