SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS dau, count(*) AS events
FROM clean_events GROUP BY 1
