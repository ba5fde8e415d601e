WITH a AS (SELECT event_time, event_type = 'login_2fa_failed' AS f FROM clean_events
           WHERE event_type IN ('login_2fa_challenge', 'login_2fa_failed')),
x AS (
    SELECT r.release_id, r.title,
           count(a.event_time) FILTER (WHERE a.event_time >= r.released_at - INTERVAL 28 DAY AND a.event_time < r.released_at) AS ba,
           count(a.event_time) FILTER (WHERE a.f AND a.event_time >= r.released_at - INTERVAL 28 DAY AND a.event_time < r.released_at) AS bf,
           count(a.event_time) FILTER (WHERE a.event_time >= r.released_at AND a.event_time < r.released_at + INTERVAL 28 DAY) AS aa,
           count(a.event_time) FILTER (WHERE a.f AND a.event_time >= r.released_at AND a.event_time < r.released_at + INTERVAL 28 DAY) AS af
    FROM releases r LEFT JOIN a ON a.event_time >= r.released_at - INTERVAL 28 DAY AND a.event_time < r.released_at + INTERVAL 28 DAY
    GROUP BY 1, 2
)
SELECT release_id, title, ba AS before_attempts, bf AS before_failed,
       round(CAST(bf AS DOUBLE) / nullif(ba, 0) * 100 * 100) / 100 AS before_failure_pct,
       aa AS after_attempts, af AS after_failed,
       round(CAST(af AS DOUBLE) / nullif(aa, 0) * 100 * 100) / 100 AS after_failure_pct,
       round(CAST(af AS DOUBLE) / nullif(aa, 0) * 100 * 100) / 100 - round(CAST(bf AS DOUBLE) / nullif(ba, 0) * 100 * 100) / 100 AS shift_pts
FROM x
