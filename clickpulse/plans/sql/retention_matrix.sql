WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean_events),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
r AS (
    SELECT c.cohort_month,
           (year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS k,
           count(DISTINCT a.user_id) AS n
    FROM c JOIN a USING (user_id) GROUP BY 1, 2
), s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT max(m) AS lm FROM a),
cell AS (
    SELECT s.cohort_month, s.cohort_size, t.k,
           CASE WHEN (year(lm) - year(s.cohort_month)) * 12 + month(lm) - month(s.cohort_month) >= t.k
                THEN round(coalesce(r.n, 0) * 100.0 / s.cohort_size * 10) / 10 END AS pct
    FROM s CROSS JOIN last CROSS JOIN (VALUES (0), (1), (2)) t(k)
    LEFT JOIN r ON r.cohort_month = s.cohort_month AND r.k = t.k
)
SELECT cohort_month, cohort_size,
       max(pct) FILTER (WHERE k = 0) AS m0_pct, max(pct) FILTER (WHERE k = 1) AS m1_pct, max(pct) FILTER (WHERE k = 2) AS m2_pct
FROM cell WHERE cohort_month BETWEEN DATE '2026-01-01' AND DATE '2026-06-01' GROUP BY 1, 2
