SELECT row_no, site, export_file, id, age_dx, fam_hx, eth, last_fu, last_fu_origin, fu_years, biopsy_date, biopsy_origin,
    biopsy_psa, closest_date, closest_psa, biopsy_vol, grade, pos_cores, trt_date, trt_mod
FROM typed
WHERE id < 0 OR age_dx < 0 OR fu_years < 0 OR biopsy_psa < 0 OR closest_psa < 0 OR biopsy_vol < 0 OR grade < 0 OR pos_cores < 0
