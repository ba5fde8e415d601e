-- Weekly 2FA counts and rates, as weekly_2fa_failure_rate.
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       count(*) FILTER (WHERE event_type = 'login_2fa_challenge') AS issued,
       count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS failed,
       CAST(count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed')), 0) * 100 AS raw_rate,
       round(CAST(count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed')), 0) * 100 * 100) / 100 AS rate
FROM clean_events GROUP BY 1
