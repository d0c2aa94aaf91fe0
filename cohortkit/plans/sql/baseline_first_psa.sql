SELECT quantile_cont(first_psa, 0.5) AS median, quantile_cont(first_psa, 0.25) AS q1, quantile_cont(first_psa, 0.75) AS q3
FROM subjects s LEFT JOIN first_bx f ON f.id = s.id
