"""Feature return, switches and incident impact on hand-worked rows, all made up for the tests."""

import datetime as dt

from clickpulse.operators.cleaning import clean_events
from clickpulse.operators.features import feature_switches, first_month_feature_lift, weekly_feature_retention
from clickpulse.operators.incidents import incident_impact
from tests.rows import raw_frame, raw_row


def events(spark, rows):
    """Clean events from (user, time, type or feature)."""
    kinds = {"signup", "login", "login_2fa_challenge", "login_2fa_failed", "logout"}
    raw = [raw_row(i, u, f"{t} 10:00:00" if len(t) == 10 else t, x if x in kinds else "feature_use", None if x in kinds else x) for i, (u, t, x) in enumerate(rows)]
    return clean_events(raw_frame(spark, raw))


def cells(df):
    return {tuple(str(x) if isinstance(x, dt.date) else x for x in r) for r in df.collect()}


def test_first_month_lift(spark):
    rows = [
        (1, "2026-01-05", "chart"), (1, "2026-01-06", " Chart"), (1, "2026-02-01", "login"),  # with chart, back
        (2, "2026-01-05", "chart"), (2, "2026-03-01", "login"),  # with chart, back only later
        (3, "2026-01-31", "login"), (3, "2026-02-01", "chart"),  # without, back; uses it too late
        (4, "2026-02-10", "login"), (5, "2026-01-05", "table"), (6, "2026-03-01", "chart"),  # the last cohort isn't over
        (7, "2026-04-02", "login"),
    ]
    assert cells(first_month_feature_lift(events(spark, rows))) == {("chart", 2, 1, 3, 1, 16.67), ("table", 1, 0, 4, 2, -50.0)}


def test_weekly_return_to_a_feature(spark):
    rows = [
        (1, "2026-03-02", "chart"), (1, "2026-03-08", "CHART"), (1, "2026-03-09", "chart"),  # back
        (2, "2026-03-03", "chart"), (2, "2026-03-16", "chart"),  # skips a week
        (3, "2026-03-04", "table"), (3, "2026-03-11", "chart"),  # another feature
        (4, "2026-03-23", "login"),
    ]
    assert cells(weekly_feature_retention(events(spark, rows))) == {
        ("2026-03-02", "chart", 2, 1, 50.0), ("2026-03-02", "table", 1, 0, 0.0), ("2026-03-09", "chart", 2, 0, 0.0),
    }


def test_switches_between_features(spark):
    rows = [
        (1, "2026-01-05", "a"), (1, "2026-01-06", "b"), (1, "2026-02-02", "c"), (1, "2026-02-03", "d"), (1, "2026-02-04", "b"),  # a -> c; b stays
        (2, "2026-01-05", "a"), (2, "2026-03-05", "a"),  # gone for a month
        (3, "2026-01-05", "a"), (3, "2026-01-05", "c"), (3, "2026-02-05", "c"),  # nothing new
        (4, "2026-03-20", "login"),
    ]
    # February's stops don't count: March isn't over.
    assert cells(feature_switches(events(spark, rows))) == {("a", "c", 1, 33.33), ("a", None, 2, 66.67)}


def test_incident_impact(spark):
    failed = "login_2fa_failed"
    rows = [
        (1, "2026-06-03", failed), (1, "2026-06-20", "login"),  # recovered after the incident
        (2, "2026-06-09", failed),  # lost
        (3, "2026-06-02", failed), (3, "2026-06-04 09:00:00", "login"), (3, "2026-06-10", failed), (3, "2026-06-11", "logout"),  # neither
        (4, "2026-06-03 10:00:00", failed), (4, "2026-06-03 10:00:00", "login"),  # at the same time is not later
        (5, "2026-06-30", failed), (5, "2026-06-30 11:00:00", "login_2fa_challenge"),
        (6, "2026-06-15", failed),  # between the incidents
    ]
    incidents = spark.createDataFrame([(dt.date(2026, 6, 1), dt.date(2026, 6, 8)), (dt.date(2026, 6, 29), dt.date(2026, 6, 29)), (dt.date(2026, 8, 3), dt.date(2026, 8, 3))], "start_week date, end_week date")
    times = [(1, dt.datetime(2026, 5, 3, 23)), (2, dt.datetime(2026, 5, 4)), (3, dt.datetime(2026, 6, 14, 23)), (4, dt.datetime(2026, 6, 15)), (5, dt.datetime(2026, 7, 30))]
    releases = spark.createDataFrame([(i, t, f"r{i}") for i, t in times], "release_id long, released_at timestamp_ntz, title string")
    shift = spark.createDataFrame([(1, 0, 99), (2, 1, 5), (3, 0, 4), (4, 2, 5), (5, 7, 7)], "release_id long, before_failed long, after_failed long")
    assert cells(incident_impact(events(spark, rows), incidents, releases, shift)) == {
        ("2026-06-01", "2026-06-08", 2, "r2", 4, 4, 1, 2), ("2026-06-29", "2026-06-29", 3, "r3", 4, 1, 1, 0), ("2026-08-03", "2026-08-03", None, None, None, 0, 0, 0),
    }
