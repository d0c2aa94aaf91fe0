SELECT row_no, owner AS id,
    concat_ws(',', CASE WHEN age_dx IS NOT NULL THEN 'age_dx' END, CASE WHEN eth IS NOT NULL THEN 'eth' END,
        CASE WHEN last_fu IS NOT NULL THEN 'last_fu' END, CASE WHEN last_fu_origin IS NOT NULL THEN 'last_fu_origin' END,
        CASE WHEN fu_years IS NOT NULL THEN 'fu_years' END) AS fields
FROM owned
WHERE id IS NULL AND owner IS NOT NULL
  AND (age_dx IS NOT NULL OR eth IS NOT NULL OR last_fu IS NOT NULL OR last_fu_origin IS NOT NULL OR fu_years IS NOT NULL)
