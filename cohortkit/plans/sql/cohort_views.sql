-- Shared views over the raw tables sheet_rows, sheet_columns and kin_degrees.
WITH typed AS (
    SELECT row_no, site, export_file,
        TRY_CAST(CASE WHEN trim(id) IN ('', 'NA') THEN NULL ELSE trim(id) END AS BIGINT) AS id,
        TRY_CAST(CASE WHEN trim(age_dx) IN ('', 'NA') THEN NULL ELSE trim(age_dx) END AS INTEGER) AS age_dx,
        CASE WHEN trim(fam_hx) IN ('', 'NA') THEN NULL ELSE trim(fam_hx) END AS fam_hx,
        CASE WHEN trim(eth) IN ('', 'NA') THEN NULL ELSE trim(eth) END AS eth,
        TRY_CAST(TRY_STRPTIME(CASE WHEN trim(last_fu) IN ('', 'NA') THEN NULL ELSE trim(last_fu) END, '%Y-%m-%d') AS DATE) AS last_fu,
        CASE WHEN trim(last_fu_origin) IN ('', 'NA') THEN NULL ELSE trim(last_fu_origin) END AS last_fu_origin,
        TRY_CAST(replace(CASE WHEN trim(fu_years) IN ('', 'NA') THEN NULL ELSE trim(fu_years) END, ' years', '') AS DOUBLE) AS fu_years,
        TRY_CAST(TRY_STRPTIME(CASE WHEN trim(biopsy_date) IN ('', 'NA') THEN NULL ELSE trim(biopsy_date) END, '%Y-%m-%d') AS DATE) AS biopsy_date,
        CASE WHEN trim(biopsy_origin) IN ('', 'NA') THEN NULL ELSE trim(biopsy_origin) END AS biopsy_origin,
        TRY_CAST(CASE WHEN trim(biopsy_psa) IN ('', 'NA') THEN NULL ELSE trim(biopsy_psa) END AS DOUBLE) AS biopsy_psa,
        TRY_CAST(TRY_STRPTIME(CASE WHEN trim(closest_date) IN ('', 'NA') THEN NULL ELSE trim(closest_date) END, '%Y-%m-%d') AS DATE) AS closest_date,
        TRY_CAST(CASE WHEN trim(closest_psa) IN ('', 'NA') THEN NULL ELSE trim(closest_psa) END AS DOUBLE) AS closest_psa,
        TRY_CAST(CASE WHEN trim(biopsy_vol) IN ('', 'NA') THEN NULL ELSE trim(biopsy_vol) END AS DOUBLE) AS biopsy_vol,
        TRY_CAST(CASE WHEN trim(grade) IN ('', 'NA') THEN NULL ELSE trim(grade) END AS INTEGER) AS grade,
        TRY_CAST(CASE WHEN trim(pos_cores) IN ('', 'NA') THEN NULL ELSE trim(pos_cores) END AS INTEGER) AS pos_cores,
        TRY_CAST(TRY_STRPTIME(CASE WHEN trim(trt_date) IN ('', 'NA') THEN NULL ELSE trim(trt_date) END, '%Y-%m-%d') AS DATE) AS trt_date,
        CASE WHEN trim(trt_mod) IN ('', 'NA') THEN NULL ELSE trim(trt_mod) END AS trt_mod
    FROM sheet_rows
),
clean AS (
    SELECT row_no, site, export_file, id,
        CASE WHEN age_dx >= 0 THEN age_dx END AS age_dx,
        lower(fam_hx) AS fam_hx, lower(eth) AS eth, last_fu, lower(last_fu_origin) AS last_fu_origin,
        CASE WHEN fu_years >= 0 THEN fu_years END AS fu_years,
        biopsy_date, lower(biopsy_origin) AS biopsy_origin,
        CASE WHEN biopsy_psa >= 0 THEN biopsy_psa END AS biopsy_psa,
        closest_date,
        CASE WHEN closest_psa >= 0 THEN closest_psa END AS closest_psa,
        CASE WHEN biopsy_vol >= 0 THEN biopsy_vol END AS biopsy_vol,
        CASE WHEN grade >= 0 THEN grade END AS grade,
        CASE WHEN pos_cores >= 0 THEN pos_cores END AS pos_cores,
        trt_date, lower(trt_mod) AS trt_mod
    FROM typed
),
owned AS (
    SELECT *, last_value(id IGNORE NULLS) OVER (
        PARTITION BY export_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
    FROM clean
),
subjects AS (
    SELECT id, site, age_dx,
        regexp_replace(regexp_replace(regexp_replace(eth, 'latin', 'hispanic'), 'south east asian', 'asian'),
                       'native american', 'first nations') AS eth,
        last_fu, last_fu_origin, fu_years
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no) AS k FROM clean WHERE id IS NOT NULL)
    WHERE k = 1
),
family AS (
    SELECT owner AS id, row_no, fam_hx FROM owned
    WHERE owner IS NOT NULL AND (fam_hx IS NOT NULL OR id IS NOT NULL)
),
biopsies AS (
    SELECT owner AS id, row_no,
        row_number() OVER (PARTITION BY owner ORDER BY biopsy_date ASC NULLS LAST, row_no) AS seq,
        biopsy_date,
        regexp_replace(regexp_replace(biopsy_origin, 'biopsy_diagnostic', 'biopsy'), 'biopsy_posttreatment', 'biopsy') AS biopsy_origin,
        biopsy_origin AS origin_raw,
        biopsy_psa, biopsy_vol, grade, pos_cores
    FROM owned
    WHERE owner IS NOT NULL AND (id IS NOT NULL OR biopsy_date IS NOT NULL OR biopsy_origin IS NOT NULL
        OR biopsy_psa IS NOT NULL OR biopsy_vol IS NOT NULL OR grade IS NOT NULL OR pos_cores IS NOT NULL)
),
readings AS (
    SELECT owner AS id, row_no,
        row_number() OVER (PARTITION BY owner ORDER BY closest_date ASC NULLS LAST, row_no) AS seq,
        closest_date, closest_psa
    FROM owned
    WHERE owner IS NOT NULL AND (id IS NOT NULL OR closest_date IS NOT NULL OR closest_psa IS NOT NULL)
),
treatment_rows AS (
    SELECT owner AS id, row_no, trt_date, trt_mod FROM owned
    WHERE owner IS NOT NULL AND (trt_date IS NOT NULL OR trt_mod IS NOT NULL)
),
treatments AS (
    SELECT id, row_no, row_number() OVER (PARTITION BY id ORDER BY trt_date ASC NULLS LAST, row_no) AS seq, trt_date, trt_mod
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id, trt_date, trt_mod ORDER BY row_no) AS k
        FROM (SELECT owner AS id, row_no, trt_date, replace(trt_mod, 'adt', 'lhrh') AS trt_mod FROM owned
              WHERE owner IS NOT NULL AND (id IS NOT NULL OR trt_date IS NOT NULL OR trt_mod IS NOT NULL))
    )
    WHERE k = 1
),
labels AS (
    SELECT s.id,
        CASE WHEN f.grade = 1 THEN 'g1' WHEN f.grade IS NOT NULL THEN 'gx' ELSE 'ungraded' END AS cohort,
        f.grade AS first_grade,
        CAST(coalesce(f.seq - 1, (SELECT count(*) FROM biopsies b WHERE b.id = s.id)) AS INTEGER) AS n_trimmed
    FROM subjects s
    LEFT JOIN (
        SELECT id, grade, seq FROM (
            SELECT id, grade, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM biopsies WHERE grade IS NOT NULL)
        WHERE k = 1
    ) f ON f.id = s.id
),
trimmed AS (
    SELECT b.*, l.cohort FROM biopsies b JOIN labels l ON b.id = l.id
    WHERE l.cohort <> 'ungraded' AND b.seq > l.n_trimmed
),
g1 AS (SELECT id FROM labels WHERE cohort = 'g1'),
first_bx AS (
    SELECT id, biopsy_date AS first_date, biopsy_psa AS first_psa, pos_cores AS first_cores,
        CASE WHEN biopsy_psa IS NULL OR biopsy_vol IS NULL THEN NULL
             WHEN biopsy_vol <> 0 THEN biopsy_psa / biopsy_vol
             WHEN biopsy_psa > 0 THEN 'Infinity'::DOUBLE
             WHEN biopsy_psa < 0 THEN '-Infinity'::DOUBLE END AS first_density
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY biopsy_date, row_no) AS k FROM biopsies WHERE biopsy_date IS NOT NULL)
    WHERE k = 1
)
