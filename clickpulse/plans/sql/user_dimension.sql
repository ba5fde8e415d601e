SELECT user_id, min(event_time) AS first_signup_time,
       CAST(date_trunc('month', min(event_time)) AS DATE) AS signup_month,
       arg_min_null(plan_tier, (event_time, event_id)) AS signup_tier,
       count(*) AS signup_count
FROM clean_events WHERE event_type = 'signup' GROUP BY 1
