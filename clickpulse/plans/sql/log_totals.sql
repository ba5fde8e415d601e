SELECT (SELECT count(*) FROM clickstream) AS raw_rows, count(*) AS clean_events,
       count(DISTINCT user_id) AS users, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM clean_events
