WITH q AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'no_user' WHEN t IS NULL THEN 'bad_time' WHEN ty IS NULL THEN 'no_type' END AS reason
    FROM (
        SELECT *, CASE WHEN regexp_full_match(trim(event_timestamp, ' ' || chr(9)),
                                              '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                       THEN try_cast(replace(trim(event_timestamp, ' ' || chr(9)), 'T', ' ') AS TIMESTAMP) END AS t,
                  nullif(lower(trim(event_type, ' ' || chr(9))), '') AS ty
        FROM clickstream
    ) p
),
s AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE reason = 'no_user') AS no_user,
           count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
           count(*) FILTER (WHERE reason = 'no_type') AS no_type,
           count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT event_id) FILTER (WHERE reason IS NULL) AS dropped_repeats,
           count(DISTINCT event_id) FILTER (WHERE reason IS NULL) AS clean_events,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clickstream)) AS exact_copies
    FROM q
)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM s
UNPIVOT (rows FOR check_name IN (total_rows, no_user, bad_time, no_type, dropped_repeats, clean_events, exact_copies))
