SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, plan_tier, count(DISTINCT user_id) AS wau
FROM clean_events WHERE plan_tier IS NOT NULL GROUP BY 1, 2
