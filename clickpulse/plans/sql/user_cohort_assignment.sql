SELECT user_id, CAST(date_trunc('month', min(event_time)) AS DATE) AS cohort_month,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT date_trunc('month', event_time)) AS active_months
FROM clean_events GROUP BY 1
