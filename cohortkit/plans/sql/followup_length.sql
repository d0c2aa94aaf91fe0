SELECT count(*) AS n, quantile_cont(fu_years, 0.5) AS median, quantile_cont(fu_years, 0.25) AS q1, quantile_cont(fu_years, 0.75) AS q3
FROM subjects WHERE id IN (SELECT id FROM g1)
