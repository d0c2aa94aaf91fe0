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
    SELECT s.site, time, count(*) AS n_at, sum(event) AS n_event
    FROM tte JOIN subjects s ON s.id = tte.id WHERE time IS NOT NULL GROUP BY s.site, time
), r AS (
    SELECT site, time, CAST(sum(n_at) OVER (PARTITION BY site ORDER BY time DESC) AS BIGINT) AS n_risk,
        CAST(n_event AS BIGINT) AS n_event, CAST(n_at - n_event AS BIGINT) AS n_censor FROM d
)
SELECT site, time, n_risk, n_event, n_censor, product(1 - n_event / n_risk) OVER (PARTITION BY site ORDER BY time) AS survival FROM r
