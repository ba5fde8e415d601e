WITH r AS (SELECT min(released_at) AS ts FROM releases WHERE released_at = TIMESTAMP '2026-06-01 00:00:00'),
w AS (SELECT * FROM weekly_rates, r WHERE week_start >= CAST(date_trunc('week', r.ts) AS DATE))
SELECT (SELECT CAST(ts AS DATE) FROM r) AS release_date,
       count(rate) AS weeks,
       round(avg(raw_rate) * 100) / 100 AS mean_rate_pct,
       round(CAST(sum(failed) AS DOUBLE) / nullif(sum(issued + failed), 0) * 100 * 100) / 100 AS pooled_rate_pct,
       max(rate) AS peak_rate_pct,
       min(week_start) FILTER (WHERE rate = (SELECT max(rate) FROM w)) AS peak_week
FROM w
