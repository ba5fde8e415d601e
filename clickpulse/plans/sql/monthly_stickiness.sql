WITH d AS (
    SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS dau FROM clean_events GROUP BY 1
), m AS (
    SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month, count(DISTINCT user_id) AS mau FROM clean_events GROUP BY 1
), dm AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, count(*) AS active_days, sum(dau) AS dau_sum FROM d GROUP BY 1
)
SELECT event_month, active_days, CAST(dau_sum AS BIGINT) AS dau_sum, mau,
       round(CAST(dau_sum AS DOUBLE) / (active_days * mau) * 100 * 100) / 100 AS stickiness_pct
FROM dm JOIN m USING (event_month)
