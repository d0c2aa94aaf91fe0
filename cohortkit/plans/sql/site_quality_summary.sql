, raw AS (
    SELECT row_no,
        nullif(nullif(trim(id), ''), 'NA') IS NULL AND nullif(nullif(trim(age_dx), ''), 'NA') IS NULL
        AND nullif(nullif(trim(fam_hx), ''), 'NA') IS NULL AND nullif(nullif(trim(eth), ''), 'NA') IS NULL
        AND nullif(nullif(trim(last_fu), ''), 'NA') IS NULL AND nullif(nullif(trim(last_fu_origin), ''), 'NA') IS NULL
        AND nullif(nullif(trim(fu_years), ''), 'NA') IS NULL AND nullif(nullif(trim(biopsy_date), ''), 'NA') IS NULL
        AND nullif(nullif(trim(biopsy_origin), ''), 'NA') IS NULL AND nullif(nullif(trim(biopsy_psa), ''), 'NA') IS NULL
        AND nullif(nullif(trim(closest_date), ''), 'NA') IS NULL AND nullif(nullif(trim(closest_psa), ''), 'NA') IS NULL
        AND nullif(nullif(trim(biopsy_vol), ''), 'NA') IS NULL AND nullif(nullif(trim(grade), ''), 'NA') IS NULL
        AND nullif(nullif(trim(pos_cores), ''), 'NA') IS NULL AND nullif(nullif(trim(trt_date), ''), 'NA') IS NULL
        AND nullif(nullif(trim(trt_mod), ''), 'NA') IS NULL AS blank
    FROM sheet_rows
), neg AS (
    SELECT row_no FROM typed
    WHERE id < 0 OR age_dx < 0 OR fu_years < 0 OR biopsy_psa < 0 OR closest_psa < 0 OR biopsy_vol < 0 OR grade < 0 OR pos_cores < 0
)
SELECT o.site, count(*) AS n_rows, count(DISTINCT o.export_file) AS n_files, count(o.id) AS n_header_rows, count(DISTINCT o.id) AS n_ids,
    count(CASE WHEN o.owner IS NULL THEN 1 END) AS n_orphan_rows,
    count(CASE WHEN o.row_no IN (SELECT row_no FROM neg) THEN 1 END) AS n_negative_rows,
    count(CASE WHEN r.blank THEN 1 END) AS n_blank_rows,
    count(CASE WHEN o.id IS NULL AND o.owner IS NOT NULL AND (o.age_dx IS NOT NULL OR o.eth IS NOT NULL OR o.last_fu IS NOT NULL
        OR o.last_fu_origin IS NOT NULL OR o.fu_years IS NOT NULL) THEN 1 END) AS n_stray_rows
FROM owned o JOIN raw r ON r.row_no = o.row_no
GROUP BY o.site
