SELECT DISTINCT user_id, cohort_month, signup_timestamp, nullif(lower(trim(plan_tier, ' ' || chr(9))), '') AS plan_tier
FROM user_profiles
