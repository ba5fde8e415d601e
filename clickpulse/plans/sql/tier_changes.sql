WITH e AS (SELECT * FROM clean_events WHERE plan_tier IS NOT NULL),
f AS (
    SELECT user_id, arg_min(plan_tier, (event_time, event_id)) AS first_tier,
           arg_max(plan_tier, (event_time, event_id)) AS latest_tier, count(DISTINCT plan_tier) AS tiers
    FROM e GROUP BY 1
)
SELECT f.user_id, f.first_tier, f.latest_tier, f.tiers,
       (SELECT min(event_time) FROM e WHERE e.user_id = f.user_id AND e.plan_tier <> f.first_tier) AS first_change_time
FROM f WHERE f.tiers >= 2
