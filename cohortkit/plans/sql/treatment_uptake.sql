SELECT trt_mod, count(DISTINCT id) AS n, count(DISTINCT id) * 100.0 / (SELECT count(*) FROM g1) AS pct
FROM treatments WHERE id IN (SELECT id FROM g1) GROUP BY trt_mod
