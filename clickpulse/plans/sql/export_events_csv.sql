SELECT event_id, user_id, event_time, event_type, feature_name, platform, plan_tier FROM clean_events
