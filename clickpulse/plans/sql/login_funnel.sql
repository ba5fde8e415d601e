WITH g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time > lag(event_time) OVER w + INTERVAL 90 MINUTE THEN 1 ELSE 0 END AS starts
    FROM clean_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), s AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
), per AS (
    SELECT user_id, sid,
           arg_min(event_type, (event_time, event_id)) FILTER (WHERE event_type IN ('login', 'login_2fa_challenge', 'login_2fa_failed')) AS first_login,
           min(event_time) FILTER (WHERE event_type IN ('login', 'login_2fa_challenge', 'login_2fa_failed')) AS login_time,
           max(event_time) FILTER (WHERE event_type = 'feature_use') AS last_action
    FROM s GROUP BY 1, 2
), o AS (
    SELECT CASE first_login WHEN 'login' THEN 'plain' WHEN 'login_2fa_challenge' THEN 'passed'
                            WHEN 'login_2fa_failed' THEN 'failed' ELSE 'none' END AS outcome,
           CASE WHEN first_login IS NULL THEN last_action IS NOT NULL
                ELSE coalesce(last_action >= login_time, false) END AS has_action
    FROM per
)
SELECT outcome, count(*) AS sessions, count(*) FILTER (WHERE has_action) AS sessions_with_action,
       round(count(*) FILTER (WHERE has_action) * 100.0 / count(*) * 100) / 100 AS action_rate_pct
FROM o GROUP BY 1
