WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
u AS (
    SELECT user_id, min(m) AS cohort_month,
           (year(max(m)) - year(min(m))) * 12 + month(max(m)) - month(min(m)) AS last_offset
    FROM a GROUP BY 1
),
lm AS (SELECT max(m) AS lm FROM a),
s AS (SELECT cohort_month, count(*) AS size FROM u GROUP BY 1),
g AS (
    SELECT cohort_month, size, CAST(k AS BIGINT) AS k
    FROM s, lm, range(0, (year(lm) - year(cohort_month)) * 12 + month(lm) - month(cohort_month) + 1) t(k)
)
SELECT g.cohort_month, g.k AS months_since_signup,
       count(u.user_id) AS surviving_users,
       round(count(u.user_id) * 100.0 / any_value(g.size) * 10) / 10 AS survival_pct
FROM g LEFT JOIN u ON u.cohort_month = g.cohort_month AND u.last_offset >= g.k
GROUP BY 1, 2
