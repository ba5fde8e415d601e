WITH u AS (
    SELECT user_id, CAST(date_trunc('month', min(event_time)) AS DATE) AS signup_month,
           arg_min_null(plan_tier, (event_time, event_id)) AS signup_tier, count(*) AS n
    FROM clean_events WHERE event_type = 'signup' GROUP BY 1
)
SELECT signup_month, signup_tier, count(*) AS new_users, CAST(sum(n - 1) AS BIGINT) AS repeat_signups
FROM u GROUP BY 1, 2
