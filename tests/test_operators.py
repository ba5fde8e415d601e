"""Operators on hand-written rows with hand-derived expected results."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import month_offset, round_half_even, round_half_up
from clickpulse.operators import cleaning, reliability, retention, sessions
from tests.rows import BASE_ROWS, raw_frame, raw_row

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_events_rules(spark):
    ev = cleaning.clean_events(raw_frame(spark))
    got = {r["event_id"]: r for r in ev.collect()}
    assert 17 not in got and 18 not in got and 19 not in got and 20 not in got
    assert got[4]["event_type"] == "login_2fa_challenge"
    assert got[10]["plan_tier"] == "free"
    assert got[3]["event_time"] == dt.datetime(2026, 5, 1, 10, 30, 0, 1)
    assert got[2]["source_file"] == "f1.csv"
    assert got[15]["event_time"] == dt.datetime(2026, 5, 15, 10, 59) and got[15]["source_file"] == "f0.csv"
    assert len(got) == 19


def test_quarantine_reasons_and_quality_law(spark):
    raw = raw_frame(spark)
    q = rows(cleaning.quarantined_rows(raw), "event_id", "reason")
    assert q == [(17, "no_user"), (18, "bad_time"), (19, "bad_time"), (20, "no_type")]
    counts = dict(rows(cleaning.data_quality_counts(raw), "check_name", "rows"))
    assert counts["total_rows"] == len(BASE_ROWS)
    assert counts["clean_events"] == 19 and counts["dropped_repeats"] == 2
    parts = ["no_user", "bad_time", "no_type", "dropped_repeats", "clean_events"]
    assert sum(counts[p] for p in parts) == counts["total_rows"]


def test_month_offset_counts_boundaries(spark):
    df = spark.createDataFrame([(D(2026, 1, 31), D(2026, 2, 1)), (D(2025, 12, 1), D(2026, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(month_offset("a", "b")).collect()] == [1, 1]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(1.0 / 32 * 100,), (0.125 * 100,)], "x double")
    up = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert up == [3.13, 12.5] and even == [3.12, 12.5]


def test_cohort_retention(spark):
    ev = cleaning.clean_events(raw_frame(spark))
    got = rows(retention.cohort_retention(ev), "cohort_month", "months_since_signup", "retained_users")
    assert got == [
        (D(2025, 12, 1), 0, 1),
        (D(2025, 12, 1), 1, 1),
        (D(2026, 4, 1), 0, 3),
        (D(2026, 4, 1), 1, 2),
        (D(2026, 4, 1), 2, 3),
        (D(2026, 4, 1), 3, 1),
        (D(2026, 5, 1), 0, 2),
        (D(2026, 5, 1), 1, 1),
        (D(2026, 6, 1), 0, 1),
    ]


def test_weekly_failure_rate_and_pivot(spark):
    ev = cleaning.clean_events(raw_frame(spark))
    weekly = {r["week_start"]: r for r in reliability.weekly_failure_rate(ev).collect()}
    assert (weekly[D(2026, 6, 1)]["challenges_issued"], weekly[D(2026, 6, 1)]["challenges_failed"]) == (2, 1)
    assert weekly[D(2026, 6, 1)]["two_fa_failure_rate_pct"] == 33.33
    assert weekly[D(2026, 6, 8)]["two_fa_failure_rate_pct"] == 100.0
    assert weekly[D(2026, 7, 6)]["two_fa_failure_rate_pct"] is None
    pivot = rows(reliability.weekly_failure_pivot(ev), "week_start", "login_2fa_challenge", "login_2fa_failed")
    assert pivot == [(D(2026, 6, 1), 2, 1), (D(2026, 6, 8), 0, 1)]


def test_pivot_rounds_ties_to_even(spark):
    made_up = [raw_row(100 + i, 50, f"2026-06-02 10:{i:02d}:00", "login_2fa_challenge") for i in range(31)]
    made_up.append(raw_row(200, 50, "2026-06-02 11:00:00", "login_2fa_failed"))
    ev = cleaning.clean_events(raw_frame(spark, made_up))
    assert reliability.weekly_failure_pivot(ev).first()["failure_rate_pct"] == 3.12
    assert reliability.weekly_failure_rate(ev).first()["two_fa_failure_rate_pct"] == 3.13


def test_segment_retention_pro(spark):
    ev = cleaning.clean_events(raw_frame(spark))
    got = rows(
        retention.segment_retention(ev, "plan_tier", "pro", 2),
        "cohort_month",
        "months_since_signup",
        "retained_users",
        "retention_pct",
    )
    assert got == [
        (D(2026, 4, 1), 0, 2, 100.0),
        (D(2026, 4, 1), 1, 1, 50.0),
        (D(2026, 4, 1), 2, 2, 100.0),
        (D(2026, 6, 1), 0, 1, 100.0),
    ]


def test_sessions_gap_rule(spark):
    ev = cleaning.clean_events(raw_frame(spark)).where(F.col("user_id") == 7)
    got = rows(sessions.session_table(sessions.sessionize(ev, 90)), "session_start", "session_end", "event_count")
    assert got == [
        (dt.datetime(2025, 12, 31, 22, 0), dt.datetime(2025, 12, 31, 23, 30), 2),
        (dt.datetime(2026, 1, 1, 1, 1), dt.datetime(2026, 1, 1, 1, 1), 1),
    ]


def test_sessions_chain_across_many_hours(spark):
    # one made-up user active every 30 minutes for two days: a single session
    made_up = []
    start = dt.datetime(2026, 3, 1, 0, 0)
    for i in range(96):
        t = start + dt.timedelta(minutes=30 * i)
        made_up.append(raw_row(1000 + i, 9, t.strftime("%Y-%m-%d %H:%M:%S"), "feature_use", "x"))
    ev = cleaning.clean_events(raw_frame(spark, made_up))
    got = sessions.session_table(sessions.sessionize(ev, 90)).collect()
    assert len(got) == 1 and got[0]["event_count"] == 96


def test_login_funnel_outcomes(spark):
    ev = cleaning.clean_events(raw_frame(spark))
    got = {r["outcome"]: (r["sessions"], r["sessions_with_action"]) for r in sessions.login_funnel(sessions.sessionize(ev)).collect()}
    assert got["plain"][1] == 1
    assert got["failed"] == (2, 0)
