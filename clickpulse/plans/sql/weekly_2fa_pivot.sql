SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       count(*) FILTER (WHERE event_type = 'login_2fa_challenge') AS login_2fa_challenge,
       count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS login_2fa_failed,
       round_even(CAST(count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS DOUBLE) / count(*) * 100 * 100, 0) / 100
           AS failure_rate_pct
FROM clean_events WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed') GROUP BY 1
