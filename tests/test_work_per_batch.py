"""Events are read, sorted and compared no more than a result needs. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import norm
from clickpulse.operators import scoring
from clickpulse.operators.cleaning import clean_events, usable_rows
from clickpulse.operators.sessions import session_table, sessionize
from clickpulse.plans.jobs import rows_left
from clickpulse.plans.merge import Silver
from clickpulse.sources import stored
from clickpulse.streaming.refresh import Activity, GoldTables, Sessions
from tests.rows import BASE_ROWS, raw_frame, raw_row


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


class Closed(Silver):
    """A Silver table that can't be read."""

    def changes(self, spark, before=None):
        raise AssertionError("events were read again")


def test_new_events_join_sessions_without_reading_old_ones(spark, scratch):
    first = [raw_row(900, 70, "2026-03-01 23:00:00", "login"), raw_row(901, 70, "2026-03-02 02:00:00", "login")]
    later = [raw_row(902, 70, "2026-03-02 00:30:00", "login"), raw_row(903, 70, "2026-03-02 09:00:00", "login"), raw_row(904, 71, "2026-03-02 00:30:00", "login")]
    sessions, silver = Sessions(f"{scratch}/joined-sessions"), Closed(f"{scratch}/closed")
    for batch, part in enumerate((first, later)):
        changed = usable_rows(raw_frame(spark, part)).withColumn("change", F.lit(1))
        sessions(spark, batch, changed, silver)
    assert rows(sessions.read(spark)) == rows(session_table(sessionize(clean_events(raw_frame(spark, first + later)))))


def test_cleaning_sorts_no_whole_input_split(spark):
    plan = clean_events(raw_frame(spark, BASE_ROWS))._jdf.queryExecution().sparkPlan().toString()
    _, dealt, below = plan.partition("Exchange")
    assert dealt and "Aggregate" not in below and "Sort" not in below


def test_churn_features_are_counted_in_one_pass(spark):
    plan = scoring.user_month_features(clean_events(raw_frame(spark, BASE_ROWS)))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "count(distinct" not in plan


def test_gold_cells_follow_without_comparing_each_day_with_all_others(spark):
    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    active = [(1, june, "pro", False, 2, 3), (1, may, "pro", False, 0, 1), (2, june, "pro", False, 1, 0)]
    moves = GoldTables("unused")._moves(spark.createDataFrame(active, "user_id long, event_date date, plan_tier string, signup boolean, before long, after long"))
    assert "array_except" not in moves._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.cell, r.period, r.months): r.users for r in moves.collect()} == {
        ("dau", may, None): 1, ("dau", june, None): -1, ("mau", may, None): 1, ("mau", june, None): -1,
        ("cohort", may, 0): 1, ("cohort", may, 1): 1, ("cohort", june, 0): -2,
    }


def test_only_text_with_tabs_is_searched_for_them(spark):
    texts = spark.createDataFrame([(" \t A\tb \t",), ("  C d ",), ("\t \t",), ("  ",), ("",), ("\nE\n ",), (None,)], "t string")
    found = texts.select(norm("t"))
    assert "contains" in found._jdf.queryExecution().analyzed().toString().lower()
    assert [r[0] for r in found.collect()] == ["a\tb", "c d", None, None, None, "\ne\n", None]


def test_rows_of_withdrawn_events_are_found_without_shuffling_all_others(spark):
    raw = raw_frame(spark, [
        raw_row(1, 1, "2026-05-01 09:00:00", "login", source="bad"), raw_row(1, 1, "2026-05-01 09:30:00", "login", source="good"),
        raw_row(1, 1, "2026-05-01 09:30:00", "login", source="good"), raw_row(2, 1, "2026-05-02 09:00:00", "login", source="bad"),
        raw_row(3, 1, "2026-05-03 09:00:00", "login", source="good"), raw_row(4, 1, "2026-05-04 09:00:00", "login", source=None),
    ])
    files = stored(spark.createDataFrame([("bad",)], "source_file string"), "files")
    left = rows_left(clean_events(raw), raw, files)
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    assert [(r.event_id, r.source_file) for r in left.collect()] == [(1, "good")] * 2


def test_earlier_activity_on_other_days_is_dropped_before_users_are_compared(spark, scratch):
    activity = Activity(f"{scratch}/touched-days")
    for batch, times in enumerate((["05-01", "05-02", "05-02"], ["05-02", "05-03"])):
        landed = raw_frame(spark, [raw_row(10 * batch + i, 1 + i // 2, f"2026-{t} 09:00:00", "login") for i, t in enumerate(times)])
        activity.store(spark, batch, clean_events(landed).withColumn("change", F.lit(1)))
    found = activity.touched(spark, 1, ["user_id", "event_date", "plan_tier"])
    assert "strategy=broadcast" in found._jdf.queryExecution().analyzed().toString() + found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.user_id, r.event_date.day, r.before, r.after) for r in found.collect()} == {(1, 2, 1, 2), (1, 3, 0, 1)}
