SELECT event_id, sha256('retention-salt-01' || CAST(user_id AS VARCHAR)) AS user_hash, event_time, event_type, plan_tier
FROM clean_events
