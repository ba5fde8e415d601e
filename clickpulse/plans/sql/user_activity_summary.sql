WITH g AS (
    SELECT user_id, event_time, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time > lag(event_time) OVER w + INTERVAL 90 MINUTE THEN 1 ELSE 0 END AS starts
    FROM clean_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), se AS (SELECT user_id, sum(starts) AS sessions FROM g GROUP BY 1)
SELECT e.user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days,
       count(DISTINCT date_trunc('month', event_time)) AS active_months,
       CAST(any_value(se.sessions) AS BIGINT) AS sessions,
       count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS failed_2fa,
       arg_max(plan_tier, (event_time, event_id)) FILTER (WHERE plan_tier IS NOT NULL) AS latest_tier
FROM clean_events e JOIN se USING (user_id) GROUP BY 1
