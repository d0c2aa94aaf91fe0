SELECT id, row_no, CAST(seq AS INTEGER) AS seq, closest_date, closest_psa FROM readings
