SELECT id, row_no, CAST(seq AS INTEGER) AS seq, trt_date, trt_mod FROM treatments
