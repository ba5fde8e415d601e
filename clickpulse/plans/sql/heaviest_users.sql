WITH c AS (SELECT user_id, count(*) AS events FROM clean_events GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       round(events * 100.0 / (SELECT count(*) FROM clean_events) * 100) / 100 AS share_pct
FROM c ORDER BY events DESC, user_id LIMIT 10
