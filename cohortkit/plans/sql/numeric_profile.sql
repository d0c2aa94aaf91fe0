, d AS (
    SELECT t.*, CAST(k.degree AS INTEGER) AS degree FROM typed t
    LEFT JOIN kin_degrees k ON k.relation = replace(replace(lower(t.fam_hx), ' ', ''), '_', '')
), l AS (
    UNPIVOT (SELECT CAST(age_dx AS DOUBLE) AS age_dx, fu_years, biopsy_psa, closest_psa, biopsy_vol, CAST(grade AS DOUBLE) AS grade,
                    CAST(pos_cores AS DOUBLE) AS pos_cores, CAST(degree AS DOUBLE) AS degree FROM d)
    ON age_dx, fu_years, biopsy_psa, closest_psa, biopsy_vol, grade, pos_cores, degree INTO NAME key VALUE value
)
SELECT key, (SELECT count(*) FROM sheet_rows) AS n, avg(value) AS mean, max(value) AS max, min(value) AS min,
    quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM l GROUP BY key
