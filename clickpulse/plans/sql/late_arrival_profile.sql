WITH b AS (
    SELECT CASE WHEN ingested_at < event_time THEN 'early'
                WHEN ingested_at < event_time + INTERVAL 5 MINUTE THEN 'under_5m'
                WHEN ingested_at < event_time + INTERVAL 1 HOUR THEN 'under_1h'
                WHEN ingested_at < event_time + INTERVAL 24 HOUR THEN 'under_1d'
                WHEN ingested_at < event_time + INTERVAL 7 DAY THEN 'under_7d'
                ELSE 'over_7d' END AS bucket
    FROM clean_events
)
SELECT bucket, count(*) AS events, round(count(*) * 100.0 / sum(count(*)) OVER () * 100) / 100 AS share_pct
FROM b GROUP BY 1
