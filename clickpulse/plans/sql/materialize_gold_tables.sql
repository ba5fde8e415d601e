SELECT 'cohort_retention' AS table_name, count(*) AS row_count FROM (
    SELECT DISTINCT CAST(date_trunc('month', min(event_time) OVER (PARTITION BY user_id)) AS DATE) AS c,
                    CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events)
UNION ALL
SELECT 'dau_mau_stickiness', count(*) FROM (SELECT DISTINCT CAST(event_time AS DATE), plan_tier FROM clean_events WHERE plan_tier IS NOT NULL)
UNION ALL
SELECT 'weekly_2fa_failure_rate', count(*) FROM (SELECT DISTINCT date_trunc('week', event_time) FROM clean_events)
UNION ALL
SELECT 'tier_cohort_retention', count(*) FROM (
    SELECT DISTINCT cohort_month, CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS BIGINT) AS k
    FROM (
        SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m,
               min(CAST(date_trunc('month', event_time) AS DATE)) OVER (PARTITION BY user_id) AS cohort_month
        FROM clean_events
        WHERE plan_tier = 'pro' AND user_id IN (SELECT user_id FROM clean_events WHERE event_type = 'signup')
    ) WHERE (year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) <= 2
)
