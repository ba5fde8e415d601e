SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, event_type, count(*) AS events
FROM clean_events GROUP BY 1, 2
