SELECT CAST(k.degree AS INTEGER) AS degree, count(DISTINCT f.id) AS n_subjects,
    count(DISTINCT f.id) * 100.0 / (SELECT count(*) FROM subjects) AS pct
FROM family f JOIN kin_degrees k ON k.relation = replace(replace(f.fam_hx, ' ', ''), '_', '')
GROUP BY k.degree
