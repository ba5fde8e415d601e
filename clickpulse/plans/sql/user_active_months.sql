SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS activity_month, count(*) AS events
FROM clean_events GROUP BY 1, 2
