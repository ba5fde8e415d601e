SELECT * FROM clean_events
