"""Approximate, sampled, learned and written results checked against exact or held-out values."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickpulse.operators import activity, behavior, cleaning, profiling, scoring, sessions
from clickpulse.plans import jobs
from clickpulse.sources import read_clickstream


def _clean(spark, src):
    return cleaning.clean_events(read_clickstream(spark, src))


def test_approx_daily_active_users_within_bound(spark, sf001):
    ev = _clean(spark, sf001)
    exact = {(r[0], r[1]): (r[2]) for r in activity.stickiness(ev).select("event_date", "plan_tier", "dau").collect()}
    events = {
        (r[0], r[1]): r[2]
        for r in ev.where(F.col("plan_tier").isNotNull())
        .groupBy(F.to_date("event_time"), "plan_tier")
        .count()
        .collect()
    }
    est = {(r[0], r[1]): r[2] for r in activity.approx_daily_active_users(ev).collect()}
    assert est.keys() == exact.keys()
    for k, e in est.items():
        assert abs(e - exact[k]) <= 0.05 * exact[k] + 1
        assert 0 <= e <= events[k] and float(e).is_integer()


def test_approx_stickiness_rows_and_bounds(spark, sf001):
    ev = _clean(spark, sf001)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in activity.stickiness(ev).collect()}
    est = {(r[0], r[1]): (r[2], r[3]) for r in activity.approx_stickiness(ev).collect()}
    assert est.keys() == exact.keys()
    for k, (d, m) in est.items():
        assert abs(d - exact[k][0]) <= 0.05 * exact[k][0] + 1
        assert abs(m - exact[k][1]) <= 0.05 * exact[k][1] + 1


def test_sample_is_bernoulli_per_type_and_repeatable(spark, sf001):
    ev = _clean(spark, sf001)
    sample = behavior.bernoulli_sample(ev, 0.01, 7)
    got = [tuple(r) for r in sample.collect()]
    assert sorted(got) == sorted(tuple(r) for r in behavior.bernoulli_sample(ev, 0.01, 7).collect())
    clean_rows = {r["event_id"]: tuple(r) for r in ev.collect()}
    assert all(clean_rows[r[0]] == r for r in got)
    n_by_type = Counter(r[3] for r in clean_rows.values())
    k_by_type = Counter(r[3] for r in got)
    for t, n in n_by_type.items():
        assert abs(k_by_type[t] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return v in values and below <= q + 0.01 and at_or_below >= q - 0.01


def test_session_length_quantiles_rank_error(spark, sf001):
    s = sessions.sessionize(_clean(spark, sf001))
    rows = s.select(
        F.col("first_event.platform").alias("p"),
        (F.timestamp_diff("MICROSECOND", "session_start", "session_end") / 60_000_000.0).alias("m"),
    ).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["p"]].append(r["m"])
        groups["all"].append(r["m"])
    for r in sessions.session_length_quantiles(s).collect():
        values = groups[r["platform"]]
        assert r["sessions"] == len(values)
        assert _rank_ok(values, r["q"], r["minutes"])


def test_events_per_user_quantiles(spark, sf001):
    ev = _clean(spark, sf001)
    per = profiling.user_active_months(ev).collect()
    groups = defaultdict(list)
    for r in per:
        groups[r["activity_month"]].append(r["events"])
    for r in profiling.events_per_user_quantiles(ev).collect():
        values = groups[r["event_month"]]
        assert r["users"] == len(values) and r["max_events"] == max(values)
        assert _rank_ok(values, r["q"], r["events"])


def test_churn_model_beats_chance_on_held_out_month(spark, sf001):
    ev = _clean(spark, sf001)
    # Trained on earlier months, scored on the last month with observed labels;
    # a constant guess scores 0.5 (measured: about 0.54 on these tables).
    auc = scoring.holdout_auc(ev)
    assert auc > 0.52
    scores = jobs.churn_risk_scores(spark, sf001).collect()
    assert scores and all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)
    assert len({r["score_month"] for r in scores}) == 1


def test_brief_prompt_holds_aggregates_only(spark, sf001):
    row = jobs.root_cause_brief(spark, sf001).first()
    users = {str(r[0]) for r in _clean(spark, sf001).select("user_id").distinct().collect()}
    assert row["brief"] and "2FA" in row["brief"]
    assert not any(u in row["prompt"] for u in users)
