WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
m1 AS (
    SELECT c.cohort_month, count(*) AS n FROM c JOIN a USING (user_id)
    WHERE a.m = c.cohort_month + INTERVAL 1 MONTH GROUP BY 1
),
lm AS (SELECT max(m) AS lm FROM a),
ret AS (
    SELECT s.cohort_month AS period, round(coalesce(m1.n, 0) * 100.0 / s.cohort_size * 10) / 10 AS value
    FROM s CROSS JOIN lm LEFT JOIN m1 USING (cohort_month)
    WHERE s.cohort_month + INTERVAL 1 MONTH <= lm.lm
),
d AS (SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS dau FROM clean_events GROUP BY 1),
mm AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month, count(DISTINCT user_id) AS mau FROM clean_events GROUP BY 1),
dm AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, count(*) AS days, sum(dau) AS dsum FROM d GROUP BY 1),
st AS (SELECT event_month AS period, round(CAST(dsum AS DOUBLE) / (days * mau) * 100 * 100) / 100 AS value FROM dm JOIN mm USING (event_month)),
v AS (
    SELECT 'stickiness_pct' AS kpi, period, value FROM st
    UNION ALL SELECT 'month1_retention_pct', period, value FROM ret
    UNION ALL SELECT 'two_fa_failure_rate_pct', week_start, rate FROM weekly_rates
)
SELECT v.kpi, v.period, CAST(v.value AS DOUBLE) AS value, t.target,
       CASE WHEN v.value IS NULL THEN 'no_data'
            WHEN (t.comparison = '>' AND v.value > t.target) OR (t.comparison = '<' AND v.value < t.target) THEN 'pass'
            ELSE 'fail' END AS status
FROM v JOIN kpi_targets t USING (kpi)
