, f AS (
    SELECT o.row_no, row_number() OVER (ORDER BY o.row_no) AS rec, o.owner AS id,
        CASE WHEN t.age_dx > 0 THEN t.age_dx END AS age_dx,
        replace(replace(lower(t.fam_hx), ' ', '_'), '_', '') AS fam_hx,
        replace(lower(t.eth), ' ', '_') AS eth, t.last_fu, replace(lower(t.last_fu_origin), ' ', '_') AS last_fu_origin,
        CASE WHEN t.fu_years > 0 THEN t.fu_years END AS fu_years, t.biopsy_date,
        replace(lower(t.biopsy_origin), ' ', '_') AS biopsy_origin,
        CASE WHEN t.biopsy_psa > 0 THEN t.biopsy_psa END AS biopsy_psa, t.closest_date,
        CASE WHEN t.closest_psa > 0 THEN t.closest_psa END AS closest_psa,
        CASE WHEN t.biopsy_vol > 0 THEN t.biopsy_vol END AS biopsy_vol,
        CASE WHEN t.grade > 0 THEN t.grade END AS grade,
        CASE WHEN t.pos_cores > 0 THEN t.pos_cores END AS pos_cores,
        t.trt_date, replace(lower(t.trt_mod), ' ', '_') AS trt_mod
    FROM owned o JOIN typed t ON t.row_no = o.row_no
)
SELECT f.row_no, f.rec, f.id, f.age_dx, f.fam_hx, CAST(k.degree AS INTEGER) AS degree, f.eth, f.last_fu, f.last_fu_origin, f.fu_years,
    f.biopsy_date, f.biopsy_origin, f.biopsy_psa, f.closest_date, f.closest_psa, f.biopsy_vol, f.grade, f.pos_cores, f.trt_date, f.trt_mod
FROM f LEFT JOIN kin_degrees k ON k.relation = f.fam_hx
