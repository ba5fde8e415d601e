-- Clean (Silver) events: usable rows, earliest event time per event_id, ties to
-- earliest ingested_at, then smallest source_file.
SELECT event_id, user_id, event_time, event_type, feature_name, platform, plan_tier, ingested_at, source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY event_time, ingested_at, source_file, user_id, event_type, feature_name, platform, plan_tier
    ) AS rn
    FROM (
        SELECT
            event_id,
            user_id,
            CASE WHEN regexp_full_match(trim(event_timestamp, ' ' || chr(9)),
                                        '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN try_cast(replace(trim(event_timestamp, ' ' || chr(9)), 'T', ' ') AS TIMESTAMP) END AS event_time,
            nullif(lower(trim(event_type, ' ' || chr(9))), '') AS event_type,
            nullif(lower(trim(feature_name, ' ' || chr(9))), '') AS feature_name,
            nullif(lower(trim(platform, ' ' || chr(9))), '') AS platform,
            nullif(lower(trim(plan_tier, ' ' || chr(9))), '') AS plan_tier,
            ingested_at,
            source_file
        FROM clickstream
    ) parsed
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
) ranked
WHERE rn = 1
