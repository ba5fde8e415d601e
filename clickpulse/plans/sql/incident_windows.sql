WITH lim AS (SELECT min(target) AS l FROM kpi_targets WHERE kpi = 'two_fa_failure_rate_pct'),
b AS (SELECT w.* FROM weekly_rates w, lim WHERE issued + failed >= 1 AND rate >= lim.l),
r AS (
    SELECT *, sum(s) OVER (ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS run FROM (
        SELECT *, CASE WHEN lag(week_start) OVER (ORDER BY week_start) = week_start - INTERVAL 7 DAY THEN 0 ELSE 1 END AS s FROM b
    )
)
SELECT min(week_start) AS start_week, max(week_start) AS end_week, count(*) AS weeks, max(rate) AS peak_rate_pct,
       arg_min(week_start, (-rate, week_start)) AS peak_week,
       CAST(sum(failed) AS BIGINT) AS failed, CAST(sum(issued + failed) AS BIGINT) AS attempts
FROM r GROUP BY run
