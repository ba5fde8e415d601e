SELECT event_id, user_id, event_timestamp, event_type, feature_name, platform, plan_tier, ingested_at, source_file,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN t IS NULL THEN 'bad_time' ELSE 'no_type' END AS reason
FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(event_timestamp, ' ' || chr(9)),
                                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN try_cast(replace(trim(event_timestamp, ' ' || chr(9)), 'T', ' ') AS TIMESTAMP) END AS t,
              nullif(lower(trim(event_type, ' ' || chr(9))), '') AS ty
    FROM clickstream
) p
WHERE user_id IS NULL OR t IS NULL OR ty IS NULL
