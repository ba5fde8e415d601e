WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
x AS (
    SELECT c.cohort_month, a.m AS activity_month,
           EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.m = a.m + INTERVAL 1 MONTH) AS back
    FROM a JOIN c USING (user_id)
    WHERE a.m <> (SELECT max(m) FROM a)
)
SELECT cohort_month, activity_month, count(*) AS active_users, count(*) FILTER (WHERE back) AS retained_next,
       round((count(*) - count(*) FILTER (WHERE back)) * 100.0 / count(*) * 10) / 10 AS churn_pct
FROM x GROUP BY 1, 2
