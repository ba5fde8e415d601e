SELECT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS failed,
       count(*) FILTER (WHERE event_type = 'login_2fa_challenge') AS passed,
       max(event_time) FILTER (WHERE event_type = 'login_2fa_failed') AS last_failure_at
FROM clean_events GROUP BY 1, 2 HAVING count(*) FILTER (WHERE event_type = 'login_2fa_failed') > 0
