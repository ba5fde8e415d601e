WITH um AS (
    SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m,
           bool_or(event_type = 'login_2fa_failed') AS exposed
    FROM clean_events GROUP BY 1, 2
),
x AS (
    SELECT m, exposed, EXISTS (SELECT 1 FROM um b WHERE b.user_id = um.user_id AND b.m = um.m + INTERVAL 1 MONTH) AS back
    FROM um WHERE m <> (SELECT max(m) FROM um)
)
SELECT m AS activity_month, exposed, count(*) AS active_users, count(*) FILTER (WHERE back) AS retained_next,
       round(count(*) FILTER (WHERE back) * 100.0 / count(*) * 10) / 10 AS retention_next_pct
FROM x GROUP BY 1, 2
