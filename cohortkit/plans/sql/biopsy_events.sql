SELECT id, row_no, CAST(seq AS INTEGER) AS seq, biopsy_date, biopsy_origin, biopsy_psa, biopsy_vol, grade, pos_cores FROM biopsies
