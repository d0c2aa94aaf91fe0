, t AS (
    SELECT g.id,
        (SELECT min(biopsy_date) FROM trimmed x WHERE x.id = g.id AND x.grade IS NOT NULL) AS a,
        (SELECT min(biopsy_date) FROM trimmed x WHERE x.id = g.id AND x.grade IS NOT NULL AND x.grade <> 1) AS up
    FROM g1 g
), e AS (
    SELECT t.id, t.a, CASE WHEN up IS NOT NULL THEN up ELSE s.last_fu END AS b, CASE WHEN up IS NOT NULL THEN 1 ELSE 0 END AS event
    FROM t JOIN subjects s ON s.id = t.id
), k AS (
    SELECT *, CASE WHEN CAST(a + to_years(year(b) - year(a)) AS DATE) > b THEN year(b) - year(a) - 1 ELSE year(b) - year(a) END AS k FROM e
), tte AS (
    SELECT id, a AS start, b AS "end", CAST(event AS INTEGER) AS event,
        k + date_diff('day', CAST(a + to_years(k) AS DATE), b)
            / date_diff('day', CAST(a + to_years(k) AS DATE), CAST(a + to_years(k + 1) AS DATE)) AS time
    FROM k
)
, d AS (
    SELECT time, count(*) AS n_at, sum(event) AS n_event FROM tte WHERE time IS NOT NULL GROUP BY time
), r AS (
    SELECT time, CAST(sum(n_at) OVER (ORDER BY time DESC) AS BIGINT) AS n_risk, CAST(n_event AS BIGINT) AS n_event,
        CAST(n_at - n_event AS BIGINT) AS n_censor FROM d
), c AS (
    SELECT *, product(1 - n_event / n_risk) OVER (ORDER BY time) AS survival,
        sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER (ORDER BY time) AS gw,
        sum(n_event / n_risk) OVER (ORDER BY time) AS cum_hazard
    FROM r
), curve AS (
    SELECT time, n_risk, n_event, n_censor, survival,
        CASE WHEN survival > 0 THEN sqrt(gw) END AS std_err,
        CASE WHEN survival > 0 THEN survival * exp(-1.959964 * sqrt(gw)) END AS lower,
        CASE WHEN survival > 0 THEN least(1, survival * exp(1.959964 * sqrt(gw))) END AS upper,
        cum_hazard
    FROM c
)
, p AS (
    SELECT 0.0 AS t_from, 1.0 AS survival, 1.0 AS lower, 1.0 AS upper, false AS censored, 0 AS o
    UNION ALL SELECT time, survival, lower, upper, n_censor > 0, 1 FROM curve
)
SELECT t_from, lead(t_from) OVER (ORDER BY t_from, o) AS t_to, survival, lower, upper, censored FROM p
