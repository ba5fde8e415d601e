"""First steps, cohort evidence, an experiment and withdrawn files on hand-worked rows, all made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from clickpulse.operators import activity, retention
from clickpulse.operators.behavior import user_dimension
from clickpulse.operators.cleaning import clean_events, quarantined_rows
from clickpulse.operators.experiments import sign_in_readout
from clickpulse.operators.onboarding import activation_funnel, cohort_drop_evidence
from clickpulse.plans import jobs
from clickpulse.plans.store import latest_version
from clickpulse.sources import table_path
from tests.rows import BASE_ROWS, raw_frame, raw_row
from tests.test_features_and_incidents import cells, events

FAILED, PASSED = "login_2fa_failed", "login_2fa_challenge"


def test_activation_funnel(spark):
    rows = [
        (1, "2026-01-01", "signup"), (1, "2026-01-02", "login"), (1, "2026-01-03", "a"), (1, "2026-01-04", "a"),  # returns
        (2, "2026-01-01", "signup"), (2, "2026-01-02", "a"), (2, "2026-01-03", PASSED), (2, "2026-01-03 23:00:00", "b"), (2, "2026-01-03 23:30:00", "b"),  # same day
        (3, "2026-01-01", "signup"), (3, "2026-01-02", FAILED), (3, "2026-01-29 10:00:00", "login"),  # a day too late
        (4, "2026-01-01", "signup"), (4, "2026-01-28", "login"), (4, "2026-01-27", "a"),  # used it before
        (5, "2026-02-02", "signup"), (5, "2026-02-03", "login"),  # 28 days aren't over
        (6, "2026-03-02 09:59:59", "login"),
    ]
    ev = events(spark, rows)
    assert cells(activation_funnel(ev, user_dimension(ev))) == {("2026-01-01", *r) for r in (("signup", 4, 100.0), ("login", 3, 75.0), ("feature_use", 2, 50.0), ("return", 1, 25.0))}


def test_cohort_evidence(spark):
    rows = [(1, "2026-01-05", "login"), (1, "2026-02-05", FAILED), (2, "2026-01-05", "login"), (2, "2026-02-01", FAILED), (2, "2026-02-02", PASSED), (3, "2026-01-31", "login")]
    rows += [(4, "2026-02-05", "login"), (4, "2026-04-05", FAILED), (5, "2026-03-05", "login"), (6, "2026-04-30", "login")]
    times = [(2, dt.datetime(2026, 2, 28, 23)), (1, dt.datetime(2026, 2, 1)), (3, dt.datetime(2026, 2, 1)), (4, dt.datetime(2026, 4, 1))]
    releases = spark.createDataFrame([(i, t, f"r{i}") for i, t in times], "release_id long, released_at timestamp_ntz, title string")
    got = {str(r.cohort_month): tuple(r)[1:] for r in cohort_drop_evidence(events(spark, rows), releases).collect()}
    assert got == {"2026-01-01": (3, 66.7, None, None, 2, 1, 66.67, ["r1", "r3", "r2"]), "2026-02-01": (1, 0.0, 66.7, -66.7, 0, 0, None, [])}


def test_experiment_readout(spark):
    users = {2: (1, 1, True), 4: (3, 1, False), 6: (0, 2, True), 1: (0, 4, True), 3: (1, 9, True), 5: (0, 1, True)}  # failed, passed, back in August
    rows = [(u, "2026-07-05", x) for u, (f, p, _) in users.items() for x in [FAILED] * f + [PASSED] * p]
    rows += [(u, "2026-08-01", "login") for u, (_, _, back) in users.items() if back] + [(8, "2026-07-05", "login"), (10, "2026-06-30", FAILED)]
    got = {r.metric: r for r in sign_in_readout(events(spark, rows), "2026-07-01", F.col("user_id") % 2 == 1).collect()}

    def group(odd, x, y):
        own = [(x(*v), y(*v)) for u, v in users.items() if u % 2 == odd]
        r = sum(a for a, _ in own) / sum(b for _, b in own)
        return r * 100, 10000 * 3 / 2 * sum((a - r * b) ** 2 for a, b in own) / sum(b for _, b in own) ** 2

    for metric, x, y in (("two_fa_failure_rate_pct", lambda f, p, b: f, lambda f, p, b: f + p), ("next_month_retention_pct", lambda f, p, b: b, lambda *_: 1)):
        (control, v0), (treatment, v1) = group(0, x, y), group(1, x, y)
        margin, row = 1.96 * math.sqrt(v0 + v1), got[metric]
        want = (control, treatment, treatment - control, treatment - control - margin, treatment - control + margin)
        assert row[1:3] == (3, 3) and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(row[3:8], want))
        sure = abs(treatment - control) > margin
        assert row.outcome == ("win" if sure else "unclear")
    alone = sign_in_readout(events(spark, [(2, "2026-07-05", FAILED)]), "2026-07-01", F.col("user_id") % 2 == 1).collect()
    assert sorted(tuple(r)[1:] for r in alone) == [(1, 0, 0.0, None, None, None, None, "unclear"), (1, 0, 100.0, None, None, None, None, "unclear")]


def test_withdrawn_files_leave_no_trace(spark, scratch):
    src = f"{scratch}/withdraw"
    # Event 2 lost to a row of the bad file, which is earlier and of another user; event 99 came from there only.
    bad = [raw_row(2, 8, "2026-01-01 09:00:00", "login", source="bad"), raw_row(99, 9, "2025-11-01 09:00:00", "signup", source="bad"), raw_row(98, None, "x", "login", source="bad")]
    raw_frame(spark, BASE_ROWS + bad).write.parquet(table_path(src, "clickstream"))
    jobs.ingest_bronze_to_silver(spark, src)
    files, want = spark.createDataFrame([("bad",)], "source_file string"), clean_events(raw_frame(spark))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for _ in range(2):
        assert rows(jobs.withdraw_files(spark, src, files)) == rows(want)
        assert rows(spark.read.parquet(latest_version(spark, jobs.quarantine_path(spark, src)))) == rows(quarantined_rows(raw_frame(spark)))
        later = spark.newSession()
        assert rows(later.table("cohort_retention")) == rows(retention.cohort_retention(want))
        assert rows(later.table("dau_mau_stickiness")) == rows(activity.stickiness(want))
