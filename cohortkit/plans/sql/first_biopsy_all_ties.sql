SELECT id, row_no, biopsy_date, biopsy_psa, biopsy_vol, grade, pos_cores
FROM biopsies b
WHERE biopsy_date = (SELECT min(biopsy_date) FROM biopsies x WHERE x.id = b.id)
