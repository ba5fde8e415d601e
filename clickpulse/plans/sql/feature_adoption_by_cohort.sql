WITH c AS (
    SELECT user_id, CAST(date_trunc('month', min(event_time)) AS DATE) AS cohort_month FROM clean_events GROUP BY 1
), sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
u AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m, feature_name
    FROM clean_events WHERE event_type = 'feature_use' AND feature_name IS NOT NULL
)
SELECT c.cohort_month,
       CAST((year(u.m) - year(c.cohort_month)) * 12 + month(u.m) - month(c.cohort_month) AS BIGINT) AS months_since_signup,
       u.feature_name, count(*) AS users,
       round(count(*) * 100.0 / any_value(sz.cohort_size) * 10) / 10 AS adoption_pct
FROM u JOIN c USING (user_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2, 3
