SELECT owner AS id, row_no, biopsy_date, biopsy_origin, biopsy_psa, closest_date, closest_psa, biopsy_vol, grade, pos_cores
FROM owned
WHERE owner IS NOT NULL AND (biopsy_date IS NOT NULL OR biopsy_origin IS NOT NULL OR biopsy_psa IS NOT NULL
    OR closest_date IS NOT NULL OR closest_psa IS NOT NULL OR biopsy_vol IS NOT NULL OR grade IS NOT NULL OR pos_cores IS NOT NULL)
