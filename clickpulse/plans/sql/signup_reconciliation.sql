WITH p AS (
    SELECT DISTINCT user_id, CAST(signup_timestamp AS DATE) AS d, nullif(lower(trim(plan_tier, ' ' || chr(9))), '') AS t
    FROM user_profiles
),
e AS (
    SELECT user_id, CAST(min(event_time) AS DATE) AS d, arg_min_null(plan_tier, (event_time, event_id)) AS t
    FROM clean_events WHERE event_type = 'signup' GROUP BY 1
)
SELECT coalesce(p.user_id, e.user_id) AS user_id, p.d AS profile_signup_date, e.d AS event_signup_date,
       p.t AS profile_tier, e.t AS event_tier,
       CASE WHEN e.user_id IS NULL THEN 'profile_only' WHEN p.user_id IS NULL THEN 'events_only'
            WHEN p.d IS NOT DISTINCT FROM e.d AND p.t IS NOT DISTINCT FROM e.t THEN 'match' ELSE 'mismatch' END AS status
FROM p FULL OUTER JOIN e ON p.user_id = e.user_id
