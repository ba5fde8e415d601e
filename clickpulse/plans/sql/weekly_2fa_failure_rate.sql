SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       count(*) FILTER (WHERE event_type = 'login_2fa_challenge') AS challenges_issued,
       count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS challenges_failed,
       round(CAST(count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed')), 0) * 100 * 100) / 100
           AS two_fa_failure_rate_pct
FROM clean_events GROUP BY 1
