"""Retention, activity, usage and 2FA reports on one small log worked out by hand. All rows are made up for the tests."""

import datetime as dt
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import activity, behavior, diagnostics, paths, profiling, reliability, retention
from clickpulse.operators.cleaning import clean_events
from clickpulse.operators.ordering import number_in_order
from clickpulse.sources import ensure_checkpoint_dir
from tests.rows import raw_frame, raw_row

# User 2 changes tier, user 3 never signed up and skips March, and April is the last month.
LOG = [
    (1, "2026-01-05", "signup", "pro"), (1, "2026-01-12", "login", "pro"), (1, "2026-02-03", "chart", "pro"), (1, "2026-03-02", "login", "pro"),
    (2, "2026-01-20", "signup", "free"), (2, "2026-02-10", "login", "pro"),
    (3, "2026-02-02", "login", "free"), (3, "2026-04-01", "login", "free"),
    (4, "2026-02-15", "signup", "pro"),
]
JAN, FEB, MAR, APR = (f"2026-0{m}-01" for m in range(1, 5))


@pytest.fixture(scope="module")
def ev(spark):
    kind = lambda x: ("feature_use", x) if x == "chart" else (x, None)
    return clean_events(raw_frame(spark, [raw_row(i, u, f"{d} 10:00:00", *kind(x), tier=tier) for i, (u, d, x, tier) in enumerate(LOG)])).cache()


def rows(df):
    """Rows in the order they come, dates as text."""
    return [tuple(str(x) if isinstance(x, dt.date) else x for x in r) for r in df.collect()]


def cells(df):
    found = rows(df)
    assert len(found) == len(set(found))
    return set(found)


def test_retention(ev):
    rates = {(JAN, 0, 2, 2, 100.0), (JAN, 1, 2, 2, 100.0), (JAN, 2, 1, 2, 50.0), (FEB, 0, 2, 2, 100.0), (FEB, 2, 1, 2, 50.0)}
    dense = retention.dense_retention_rates(ev)
    assert cells(retention.retention_rates(ev)) == rates
    assert cells(dense) == rates | {(JAN, 3, 0, 2, 0.0), (FEB, 1, 0, 2, 0.0)}
    assert cells(retention.retention_matrix(dense, JAN, MAR, 2)) == {(JAN, 2, 100.0, 100.0, 50.0), (FEB, 2, 100.0, 0.0, 50.0)}
    assert cells(retention.cohort_retention(ev, "week")) == {
        *(("2026-01-05", k, 1) for k in (0, 1, 4, 8)), ("2026-01-19", 0, 1), ("2026-01-19", 3, 1), ("2026-02-02", 0, 1), ("2026-02-02", 8, 1), ("2026-02-09", 0, 1),
    }


def test_retention_by_tier(ev):
    pro = {(JAN, "pro", k, 1, 100.0) for k in range(3)}
    every = {(JAN, "all", 0, 2, 100.0), (JAN, "all", 1, 2, 100.0), (JAN, "all", 2, 1, 50.0), (FEB, "all", 0, 1, 100.0)}
    assert cells(retention.retention_all_segments(ev, 2)) == pro | every | {(FEB, "pro", 0, 2, 100.0), (JAN, "free", 0, 1, 100.0)}
    assert cells(retention.signup_segment_retention(ev, behavior.user_dimension(ev), 2)) == pro | {
        (JAN, "free", 0, 1, 100.0), (JAN, "free", 1, 1, 100.0), (FEB, "pro", 0, 1, 100.0)
    }


def test_users_who_leave_and_return(ev):
    assert cells(retention.period_churn(ev)) == {(JAN, JAN, 2, 2, 0.0), (JAN, FEB, 2, 1, 50.0), (JAN, MAR, 1, 0, 100.0), (FEB, FEB, 2, 0, 100.0)}
    assert cells(retention.cohort_survival_curve(ev)) == {
        (JAN, 0, 2, 100.0), (JAN, 1, 2, 100.0), (JAN, 2, 1, 50.0), (JAN, 3, 0, 0.0), (FEB, 0, 2, 100.0), (FEB, 1, 1, 50.0), (FEB, 2, 1, 50.0)
    }
    assert cells(retention.reactivation_split(ev)) == {(JAN, 2, 2, 0, 0), (FEB, 4, 2, 2, 0), (MAR, 1, 0, 1, 0), (APR, 1, 0, 0, 1)}


def test_active_users(ev):
    assert cells(activity.monthly_stickiness(ev)) == {(JAN, 3, 3, 2, 50.0), (FEB, 4, 4, 4, 25.0), (MAR, 1, 1, 1, 100.0), (APR, 1, 1, 1, 100.0)}
    assert cells(activity.monthly_active_users(ev)) == {
        (JAN, "all", 2), (FEB, "all", 4), (MAR, "all", 1), (APR, "all", 1),
        (JAN, "pro", 1), (JAN, "free", 1), (FEB, "pro", 3), (FEB, "free", 1), (MAR, "pro", 1), (APR, "free", 1),
    }


def test_users_and_usage(ev):
    at = lambda day: f"{day} 10:00:00"
    assert cells(behavior.user_dimension(ev)) == {(1, at("2026-01-05"), JAN, "pro", 1), (2, at("2026-01-20"), JAN, "free", 1), (4, at("2026-02-15"), FEB, "pro", 1)}
    assert cells(behavior.usage_mix(ev, "plan_tier")) == {("pro", 6, 3, 66.67), ("free", 3, 2, 33.33)}
    assert cells(behavior.usage_mix(ev.where("feature_name is not null"), "feature_name")) == {("chart", 1, 1, 100.0)}
    hashes = {r.user_hash for r in behavior.pseudonymize(ev, "s-").collect()}
    assert hashes == {sha256(f"s-{u}".encode()).hexdigest() for u in range(1, 5)}


def test_order_is_part_of_the_result(spark, ev):
    assert rows(profiling.event_type_counts(ev)) == [("login", 5), ("signup", 3), ("feature_use", 1)]
    ensure_checkpoint_dir(spark)
    log = rows(number_in_order(ev.select("event_id", "event_time"), ["event_time", "event_id"], 3).select("seq", "event_time"))
    assert log == [(k, f"{day} 10:00:00") for k, day in enumerate(sorted(day for _, day, _, _ in LOG), 1)]


WEEKS = [("2026-06-01", 90, 10), ("2026-06-08", 80, 20), ("2026-06-15", 0, 0), ("2026-06-22", 1, 1), ("2026-06-29", 95, 5)]


@pytest.fixture(scope="module")
def weekly(spark):
    found = [(dt.date.fromisoformat(w), p, f, f * 100 / (p + f) if p + f else None) for w, p, f in WEEKS]
    return spark.createDataFrame(found, "week_start date, challenges_issued long, challenges_failed long, two_fa_failure_rate_pct double")


def test_incidents_and_summary(weekly):
    assert cells(diagnostics.incident_windows(weekly, F.lit(10.0))) == {
        ("2026-06-01", "2026-06-08", 2, 20.0, "2026-06-08", 30, 200), ("2026-06-22", "2026-06-22", 1, 50.0, "2026-06-22", 1, 2)
    }
    (found,) = diagnostics.failure_summary(weekly, F.lit("2026-06-03").cast("timestamp_ntz")).collect()
    assert found.asDict() | {"weeks": 4, "mean_rate_pct": 21.25, "pooled_rate_pct": 11.92, "peak_rate_pct": 50.0, "peak_week": dt.date(2026, 6, 22)} == found.asDict()


def test_evidence_and_guardrails(spark, ev, weekly):
    pivot = weekly.toDF("week_start", "login_2fa_challenge", "login_2fa_failed", "failure_rate_pct")
    found = cells(diagnostics.decision_evidence(pivot, F.lit("2026-06-10").cast("timestamp_ntz"), F.lit(10)))
    assert found == {(w, p, f, f * 100 / (p + f) if p + f else None, w >= "2026-06-08", 10.0, f * 100 >= 10 * (p + f) if p + f else None) for w, p, f in WEEKS}
    targets = spark.createDataFrame([("stickiness_pct", ">", 50.0), ("month1_retention_pct", ">", 55.0), ("two_fa_failure_rate_pct", "<", 10.0)], "kpi string, comparison string, target double")
    checks = diagnostics.kpi_guardrails(activity.monthly_stickiness(ev), retention.dense_retention_rates(ev), weekly, targets)
    status = {(kpi, period): status for kpi, period, _, _, status in rows(checks)}
    assert status == {
        ("stickiness_pct", JAN): "fail", ("stickiness_pct", FEB): "fail", ("stickiness_pct", MAR): "pass", ("stickiness_pct", APR): "pass",
        ("month1_retention_pct", JAN): "pass", ("month1_retention_pct", FEB): "fail",
        **{("two_fa_failure_rate_pct", w): s for (w, _, _), s in zip(WEEKS, ["fail", "fail", "no_data", "fail", "pass"])},
    }


def test_release_impact(spark, ev):
    # January's cohort is measured in February, February's in March.
    releases = spark.createDataFrame([(1, dt.datetime(2026, 3, 9), "r1"), (2, dt.datetime(2026, 6, 1), "r2")], "release_id long, released_at timestamp_ntz, title string")
    found = {r.release_id: (r.before_cohorts, r.before_pct, r.after_cohorts, r.after_pct, r.gap_pts) for r in diagnostics.release_impact(retention.dense_retention_rates(ev), releases).collect()}
    assert found == {1: (1, 100.0, 1, 0.0, -100.0), 2: (1, 0.0, 0, None, None)}


def test_shares_are_multiplied_before_they_are_divided(spark):
    # 23 of 160 logins are followed by a logout: 14.375%, which rounds up.
    raw = [raw_row(2 * k, k, "2026-05-01 09:00:00", "login") for k in range(160)] + [raw_row(2 * k + 1, k, "2026-05-01 09:05:00", "logout") for k in range(23)]
    assert ("login", "logout", 23, 14.38) in cells(paths.session_paths(clean_events(raw_frame(spark, raw))))
    assert reliability.weekly_failure_rate(clean_events(raw_frame(spark, raw))).first().two_fa_failure_rate_pct is None
