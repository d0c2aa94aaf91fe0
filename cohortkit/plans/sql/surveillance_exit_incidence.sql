, t AS (
    SELECT g.id, s.last_fu,
        (SELECT min(biopsy_date) FROM trimmed x WHERE x.id = g.id AND x.grade IS NOT NULL) AS a,
        (SELECT min(biopsy_date) FROM trimmed x WHERE x.id = g.id AND x.grade <> 1) AS up,
        (SELECT min(trt_date) FROM treatments x WHERE x.id = g.id) AS trt
    FROM g1 g JOIN subjects s ON s.id = g.id
    WHERE NOT EXISTS (SELECT 1 FROM treatments x WHERE x.id = g.id AND x.trt_date IS NULL AND x.trt_mod IS NOT NULL)
), e AS (
    SELECT a, coalesce(least(up, trt), last_fu) AS b,
        CASE WHEN up IS NOT NULL AND (trt IS NULL OR up <= trt) THEN 1 ELSE 0 END AS u,
        CASE WHEN trt IS NOT NULL AND (up IS NULL OR trt < up) THEN 1 ELSE 0 END AS x
    FROM t WHERE trt IS NULL OR trt >= a
), k AS (
    SELECT *, year(b) - year(a) - CASE WHEN CAST(a + to_years(year(b) - year(a)) AS DATE) > b THEN 1 ELSE 0 END AS k
    FROM e WHERE a IS NOT NULL AND b IS NOT NULL
), d AS (
    SELECT k + date_diff('day', CAST(a + to_years(k) AS DATE), b)
            / date_diff('day', CAST(a + to_years(k) AS DATE), CAST(a + to_years(k + 1) AS DATE)) AS time,
        count(*) AS n, sum(u) AS u, sum(x) AS x
    FROM k GROUP BY 1
), r AS (SELECT *, sum(n) OVER (ORDER BY time DESC) AS n_risk FROM d
), f AS (SELECT *, product(1 - (u + x) / n_risk) OVER (ORDER BY time) AS free FROM r
), p AS (SELECT *, coalesce(lag(free) OVER (ORDER BY time), 1) AS before FROM f)
SELECT time, CAST(n_risk AS BIGINT) AS n_risk, CAST(u AS BIGINT) AS n_upgrade, CAST(x AS BIGINT) AS n_treated,
    CAST(n - u - x AS BIGINT) AS n_censor, free AS exit_free,
    sum(u / n_risk * before) OVER (ORDER BY time) AS cum_upgrade, sum(x / n_risk * before) OVER (ORDER BY time) AS cum_treated
FROM p
