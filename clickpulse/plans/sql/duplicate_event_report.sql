SELECT event_id, count(*) AS raw_rows, count(DISTINCT source_file) AS files,
       count(DISTINCT (user_id, event_timestamp, event_type, feature_name, platform, plan_tier)) AS contents,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM clickstream GROUP BY 1 HAVING count(*) > 1
