"""A stream that is stopped anywhere and started again gives the batch results. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from clickpulse.operators import activity, behavior, reliability, retention
from clickpulse.operators.cleaning import clean_events
from clickpulse.operators.sessions import session_table, sessionize
from clickpulse.plans.merge import Silver, UserDimension
from clickpulse.streaming import engine
from clickpulse.streaming.engine import run_silver_stream
from clickpulse.streaming.refresh import DailyActiveUsers, GoldTables, IncidentAlerts, Sessions, WeeklyFailureRate
from tests.rows import BASE_ROWS, raw_frame, raw_row

# Event 8 is sent again as an earlier login, event 12 (a signup) as another user's, event 41 joins two sessions,
# and event 31, between two others, moves to an earlier day. Event 50, one of ten passes in a week with one
# failure, moves to another week, so that the week's rate reaches 10%.
MOVED_AT = dt.datetime(2026, 8, 3)
BEFORE = BASE_ROWS + [raw_row(50 + k, 9, "2026-03-03 10:00:00", "login_2fa_challenge") for k in range(10)] + [raw_row(60, 9, "2026-03-03 11:00:00", "login_2fa_failed")]
LATER = [
    raw_row(8, 2, "2026-06-07 23:00:00", "login", platform="mobile"),
    raw_row(12, 5, "2026-05-14 00:00:00", "login", tier="free"),
    raw_row(41, 7, "2026-01-01 00:30:00", "login", tier="free"),
    raw_row(31, 7, "2025-12-30 08:00:00", "feature_use", "chart", tier="free"),
    raw_row(42, 8, "2026-06-08 10:00:00", "login_2fa_failed", ingested=dt.datetime(2026, 8, 2)),
    raw_row(50, 9, "2026-02-20 10:00:00", "login_2fa_challenge", ingested=MOVED_AT),
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


class Stopped(Exception):
    pass


def test_a_stop_anywhere_changes_nothing(spark, scratch, monkeypatch):
    lake = f"{scratch}/restart"
    for part in (BEFORE, LATER):
        raw_frame(spark, part).coalesce(1).write.mode("append").parquet(f"{lake}/landing")
    weekly, daily, sessions, gold = WeeklyFailureRate(f"{lake}/weekly"), DailyActiveUsers(f"{lake}/daily"), Sessions(f"{lake}/sessions"), GoldTables(lake)
    alerts, dimension = IncidentAlerts(f"{lake}/alerts", WeeklyFailureRate(f"{lake}/alert-weeks"), 10), UserDimension(f"{lake}/users")
    steps = [weekly, daily, sessions, gold, alerts, dimension]

    # The second batch is stopped before the merge, after it, and after each refresh.
    for place in range(-1, len(steps) + 1):
        def stop(spark, batch, changed, silver):
            if batch == 1:
                raise Stopped

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException, match="Stopped"):
            if place < 0:
                merge = Silver.merge
                patch.setattr(engine.Silver, "merge", lambda self, spark, rows, batch: stop(spark, batch, None, None) or merge(self, spark, rows, batch))
            run_silver_stream(spark, f"{lake}/landing", lake, f"{lake}/progress", [*steps[: max(place, 0)], stop, *steps[max(place, 0) :]])
    run_silver_stream(spark, f"{lake}/landing", lake, f"{lake}/progress", steps)

    ev = clean_events(raw_frame(spark, BEFORE + LATER)).cache()
    assert rows(Silver(f"{lake}/silver").read(spark)) == rows(ev)
    tables = gold.read(spark)
    expected = [
        (weekly.read(spark), reliability.weekly_failure_rate(ev)),
        (daily.read(spark), activity.stickiness(ev, "plan_tier").select("event_date", "plan_tier", "dau")),
        (sessions.read(spark), session_table(sessionize(ev))),
        (tables["cohort_retention"], retention.cohort_retention(ev, "month")),
        (tables["dau_mau_stickiness"], activity.stickiness(ev, "plan_tier")),
        (tables["tier_cohort_retention"], retention.segment_retention(ev, "plan_tier", "pro", 2)),
        (alerts.read(spark).select("week_start"), reliability.weekly_failure_rate(ev).where("two_fa_failure_rate_pct >= 10").select("week_start")),
        (dimension.read(spark), behavior.user_dimension(ev)),
    ]
    for got, want in expected:
        assert got.columns == want.columns and rows(got) == rows(want)
    assert {str(r.week_start): r.first_alert_at for r in alerts.read(spark).collect()}["2026-03-02"] == MOVED_AT
