WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
m1 AS (SELECT c.cohort_month, count(*) AS n FROM c JOIN a USING (user_id) WHERE a.m = c.cohort_month + INTERVAL 1 MONTH GROUP BY 1),
lm AS (SELECT max(m) AS lm FROM a),
o AS (
    SELECT CAST(s.cohort_month + INTERVAL 1 MONTH AS DATE) AS meas, coalesce(m1.n, 0) AS ret, s.cohort_size AS size
    FROM s CROSS JOIN lm LEFT JOIN m1 USING (cohort_month) WHERE s.cohort_month + INTERVAL 1 MONTH <= lm.lm
),
rm AS (SELECT DISTINCT CAST(date_trunc('month', released_at) AS DATE) AS rmon FROM releases),
b AS (SELECT rmon, lag(rmon) OVER (ORDER BY rmon) AS p, lead(rmon) OVER (ORDER BY rmon) AS nx FROM rm),
r AS (SELECT r.release_id, r.released_at, r.title, b.* FROM releases r JOIN b ON CAST(date_trunc('month', r.released_at) AS DATE) = b.rmon),
agg AS (
    SELECT r.release_id, r.released_at, r.title,
           count(*) FILTER (WHERE (r.p IS NULL OR o.meas >= r.p) AND o.meas < r.rmon) AS bc,
           sum(o.ret) FILTER (WHERE (r.p IS NULL OR o.meas >= r.p) AND o.meas < r.rmon) AS br,
           sum(o.size) FILTER (WHERE (r.p IS NULL OR o.meas >= r.p) AND o.meas < r.rmon) AS bs,
           count(*) FILTER (WHERE o.meas >= r.rmon AND (r.nx IS NULL OR o.meas < r.nx)) AS ac,
           sum(o.ret) FILTER (WHERE o.meas >= r.rmon AND (r.nx IS NULL OR o.meas < r.nx)) AS ar,
           sum(o.size) FILTER (WHERE o.meas >= r.rmon AND (r.nx IS NULL OR o.meas < r.nx)) AS as_
    FROM r CROSS JOIN o GROUP BY 1, 2, 3
)
SELECT release_id, released_at, title, bc AS before_cohorts, round(br * 100.0 / bs * 10) / 10 AS before_pct,
       ac AS after_cohorts, round(ar * 100.0 / as_ * 10) / 10 AS after_pct,
       round(ar * 100.0 / as_ * 10) / 10 - round(br * 100.0 / bs * 10) / 10 AS gap_pts
FROM agg
