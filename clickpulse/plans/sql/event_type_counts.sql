SELECT event_type, count(*) AS events FROM clean_events GROUP BY 1 ORDER BY events DESC, event_type
