SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, platform, plan_tier,
       count(*) FILTER (WHERE event_type = 'login_2fa_challenge') AS passed,
       count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS failed,
       round(CAST(count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS DOUBLE) / count(*) * 100 * 100) / 100 AS failure_rate_pct
FROM clean_events WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed') GROUP BY 1, 2, 3
