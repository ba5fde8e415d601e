WITH p AS (
    SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start,
           count(*) FILTER (WHERE event_type = 'login_2fa_challenge') AS login_2fa_challenge,
           count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS login_2fa_failed,
           round_even(CAST(count(*) FILTER (WHERE event_type = 'login_2fa_failed') AS DOUBLE) / count(*) * 100 * 100, 0) / 100
               AS failure_rate_pct
    FROM clean_events WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed') GROUP BY 1
),
r AS (SELECT CAST(min(released_at) AS DATE) AS d FROM releases WHERE released_at = TIMESTAMP '2026-06-01 00:00:00'),
t AS (SELECT min(target) AS limit_pct FROM kpi_targets WHERE kpi = 'two_fa_failure_rate_pct')
SELECT week_start, login_2fa_challenge, login_2fa_failed, failure_rate_pct,
       week_start + INTERVAL 6 DAY >= r.d AS post_release, t.limit_pct,
       CASE WHEN failure_rate_pct IS NULL THEN NULL ELSE failure_rate_pct >= t.limit_pct END AS breach
FROM p, r, t
