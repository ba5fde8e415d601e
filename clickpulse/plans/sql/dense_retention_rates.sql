WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
r AS (
    SELECT c.cohort_month,
           CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS BIGINT) AS k,
           count(DISTINCT a.user_id) AS n
    FROM c JOIN a USING (user_id) GROUP BY 1, 2
), s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT max(m) AS lm FROM a),
g AS (
    SELECT cohort_month, cohort_size, CAST(k AS BIGINT) AS k
    FROM s, last, range(0, (year(lm) - year(cohort_month)) * 12 + month(lm) - month(cohort_month) + 1) t(k)
)
SELECT g.cohort_month, g.k AS months_since_signup, coalesce(r.n, 0) AS retained_users, g.cohort_size,
       round(coalesce(r.n, 0) * 100.0 / g.cohort_size * 10) / 10 AS retention_pct
FROM g LEFT JOIN r ON r.cohort_month = g.cohort_month AND r.k = g.k
