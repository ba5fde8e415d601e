SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month, plan_tier, count(DISTINCT user_id) AS mau
FROM clean_events WHERE plan_tier IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', event_time) AS DATE), 'all', count(DISTINCT user_id) FROM clean_events GROUP BY 1
