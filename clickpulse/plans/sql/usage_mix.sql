SELECT {dim}, count(*) AS events, count(DISTINCT user_id) AS users,
       round(count(*) * 100.0 / sum(count(*)) OVER () * 100) / 100 AS share_pct
FROM clean_events {where} GROUP BY 1
