SELECT id, row_no, fam_hx FROM family
