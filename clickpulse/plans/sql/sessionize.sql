WITH g AS (
    SELECT user_id, event_time,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR event_time > lag(event_time) OVER w + INTERVAL 90 MINUTE THEN 1 ELSE 0 END AS starts
    FROM clean_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), s AS (
    SELECT user_id, event_time, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
    FROM g
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count
FROM s GROUP BY user_id, sid
