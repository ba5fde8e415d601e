WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
x AS (
    SELECT a.m, a.m = c.cohort_month AS is_new,
           EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.m = a.m - INTERVAL 1 MONTH) AS prev
    FROM a JOIN c USING (user_id)
)
SELECT m AS activity_month, count(*) AS active_users, count(*) FILTER (WHERE is_new) AS new_users,
       count(*) FILTER (WHERE NOT is_new AND prev) AS retained_users,
       count(*) FILTER (WHERE NOT is_new AND NOT prev) AS reactivated_users
FROM x GROUP BY 1
