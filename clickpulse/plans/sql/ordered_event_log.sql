SELECT row_number() OVER (ORDER BY event_time, event_id) AS seq, event_id, user_id, event_time, event_type
FROM clean_events ORDER BY seq
