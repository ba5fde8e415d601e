WITH p AS (SELECT DISTINCT user_id, cohort_month FROM user_profiles),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM p GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
r AS (
    SELECT p.cohort_month,
           CAST((year(a.m) - year(p.cohort_month)) * 12 + month(a.m) - month(p.cohort_month) AS BIGINT) AS k,
           count(DISTINCT a.user_id) AS n
    FROM a JOIN p USING (user_id) GROUP BY 1, 2
)
SELECT r.cohort_month, r.k AS months_since_signup, r.n AS retained_users, s.cohort_size,
       round(r.n * 100.0 / s.cohort_size * 10) / 10 AS retention_pct
FROM r JOIN s USING (cohort_month) WHERE r.k >= 0
