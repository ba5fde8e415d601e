WITH g AS (
    SELECT user_id, event_time, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time > lag(event_time) OVER w + INTERVAL 90 MINUTE THEN 1 ELSE 0 END AS starts
    FROM clean_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), s AS (
    SELECT user_id, event_time, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g
), ss AS (
    SELECT user_id, min(event_time) AS st, max(event_time) AS en, count(*) AS n FROM s GROUP BY user_id, sid
)
SELECT CAST(st AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(n) AS avg_events, avg(epoch_us(en) - epoch_us(st)) / 60000000.0 AS avg_minutes
FROM ss GROUP BY 1
