SELECT f.id, f.row_no, f.fam_hx, CAST(k.degree AS INTEGER) AS degree
FROM family f LEFT JOIN kin_degrees k ON k.relation = replace(replace(f.fam_hx, ' ', ''), '_', '')
