WITH d AS (
    SELECT CAST(event_time AS DATE) AS event_date, plan_tier, count(DISTINCT user_id) AS dau
    FROM clean_events WHERE plan_tier IS NOT NULL GROUP BY 1, 2
), m AS (
    SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month, plan_tier, count(DISTINCT user_id) AS mau
    FROM clean_events WHERE plan_tier IS NOT NULL GROUP BY 1, 2
), dm AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, plan_tier, count(*) AS active_days, sum(dau) AS dau_sum
    FROM d GROUP BY 1, 2
)
SELECT event_month, plan_tier, active_days, CAST(dau_sum AS BIGINT) AS dau_sum, mau,
       round(CAST(dau_sum AS DOUBLE) / (active_days * mau) * 100 * 100) / 100 AS stickiness_pct
FROM dm JOIN m USING (event_month, plan_tier)
