"""Release comparisons, incident runs and KPI checks over aggregated metrics.

These operators read metric tables (weeks, months, cohorts) and the small
release calendar and KPI target tables, never raw events, except
release_failure_shift, which scans 2FA attempts once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import pct_of, ratio_pct, round_half_up

PASSED = "login_2fa_challenge"
FAILED = "login_2fa_failed"


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast df only after checking it holds at most max_rows rows; otherwise leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def release_time(releases: DataFrame, released_at: str):
    """Scalar column: the released_at of the release at that time (NULL if absent)."""
    ts = F.lit(released_at).cast("timestamp_ntz")
    return releases.where(F.col("released_at") == ts).select(F.min("released_at")).scalar()


def kpi_target(targets: DataFrame, kpi: str, column: str = "target"):
    """Scalar column: one attribute of a KPI's target row."""
    return targets.where(F.col("kpi") == kpi).select(F.min(column)).scalar()


def failure_summary(weekly: DataFrame, release_at) -> DataFrame:
    """Weeks on or after the release's Monday: count, mean, pooled and peak rate, earliest peak week."""
    since = F.trunc(F.to_date(release_at), "week")
    w = weekly.where(F.col("week_start") >= since)
    attempts = F.col("challenges_issued") + F.col("challenges_failed")
    raw_rate = ratio_pct("challenges_failed", attempts)
    rounded = F.col("two_fa_failure_rate_pct")
    out = w.agg(
        F.count(rounded).alias("weeks"),
        round_half_up(F.avg(raw_rate), 2).alias("mean_rate_pct"),
        round_half_up(ratio_pct(F.sum("challenges_failed"), F.sum(attempts)), 2).alias("pooled_rate_pct"),
        F.max(rounded).alias("peak_rate_pct"),
        F.min_by("week_start", F.when(rounded.isNotNull(), F.struct((-rounded).alias("r"), "week_start"))).alias(
            "peak_week"
        ),
    )
    return out.select(F.to_date(release_at).alias("release_date"), "*")


def incident_windows(weekly: DataFrame, limit_pct) -> DataFrame:
    """Maximal runs of consecutive breaching weeks (rate >= limit, at least one attempt).

    The window runs over weekly rows, whose count is bounded by the calendar.
    """
    attempts = F.col("challenges_issued") + F.col("challenges_failed")
    rate = F.col("two_fa_failure_rate_pct")
    b = weekly.where((attempts >= 1) & rate.isNotNull() & (rate >= limit_pct)).select(
        "week_start", rate.alias("rate"), F.col("challenges_failed").alias("failed"), attempts.alias("attempts")
    )
    order = Window.orderBy("week_start")
    prev = F.lag("week_start").over(order)
    starts = (prev.isNull() | (F.datediff("week_start", prev) != 7)).cast("int")
    b = b.withColumn("starts", starts)
    b = b.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    out = b.groupBy("run").agg(
        F.min("week_start").alias("start_week"),
        F.max("week_start").alias("end_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.max("rate").alias("peak_rate_pct"),
        F.min_by("week_start", F.struct((-F.col("rate")).alias("r"), "week_start")).alias("peak_week"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("attempts").cast("long").alias("attempts"),
    )
    return out.drop("run")


def kpi_guardrails(
    monthly_stickiness: DataFrame, dense_rates: DataFrame, weekly: DataFrame, targets: DataFrame
) -> DataFrame:
    """kpi, period, value, target, status ('pass', 'fail' or 'no_data'); equality fails."""
    values = (
        monthly_stickiness.select(
            F.lit("stickiness_pct").alias("kpi"), F.col("event_month").alias("period"), F.col("stickiness_pct").alias("value")
        )
        .unionByName(
            dense_rates.where(F.col("months_since_signup") == 1).select(
                F.lit("month1_retention_pct").alias("kpi"),
                F.col("cohort_month").alias("period"),
                F.col("retention_pct").alias("value"),
            )
        )
        .unionByName(
            weekly.select(
                F.lit("two_fa_failure_rate_pct").alias("kpi"),
                F.col("week_start").alias("period"),
                F.col("two_fa_failure_rate_pct").alias("value"),
            )
        )
    )
    t = bounded_broadcast(targets.select("kpi", "comparison", "target"))
    j = values.join(t, "kpi", "inner")
    v, tg, cmp = F.col("value"), F.col("target"), F.col("comparison")
    passed = F.when(cmp == ">", v > tg).when(cmp == "<", v < tg).otherwise(F.lit(False))
    status = F.when(v.isNull(), F.lit("no_data")).when(passed, F.lit("pass")).otherwise(F.lit("fail"))
    return j.select("kpi", "period", F.col("value").cast("double"), "target", status.alias("status"))


def decision_evidence(pivot: DataFrame, release_at, limit_pct) -> DataFrame:
    """Weekly 2FA pivot flagged for post-release weeks and breaches; aggregates only."""
    post = F.date_add("week_start", 6) >= F.to_date(release_at)
    rate = F.col("failure_rate_pct")
    breach = F.when(rate.isNull(), F.lit(None).cast("boolean")).otherwise(rate >= F.col("limit_pct"))
    return pivot.select(
        "week_start",
        "login_2fa_challenge",
        "login_2fa_failed",
        "failure_rate_pct",
        post.alias("post_release"),
        limit_pct.cast("double").alias("limit_pct"),
    ).withColumn("breach", breach)


def release_impact(dense_rates: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release: pooled month-1 retention of cohorts measured before it against from it onward.

    A cohort is measured in cohort_month + 1. Each measurement month is tagged
    with the latest release month at or before it (a running last-value over
    the merged, month-sized calendar), so each release's 'after' set is the
    cohorts tagged with its month and its 'before' set those tagged with the
    previous release month (or untagged, for the first release). All joins
    are equi-joins on month.
    """
    cohorts = dense_rates.where(F.col("months_since_signup") == 1).select(
        F.add_months("cohort_month", 1).alias("m"),
        F.lit(0).alias("marker"),
        "retained_users",
        "cohort_size",
    )
    rel_months = releases.select(F.trunc(F.to_date("released_at"), "month").alias("m")).distinct()
    markers = rel_months.select(
        "m", F.lit(1).alias("marker"), F.lit(None).cast("long").alias("retained_users"), F.lit(None).cast("long").alias("cohort_size")
    )
    order = Window.orderBy("m", F.desc("marker")).rowsBetween(Window.unboundedPreceding, 0)
    tagged = cohorts.unionByName(markers).withColumn(
        "anchor", F.last(F.when(F.col("marker") == 1, F.col("m")), ignorenulls=True).over(order)
    )
    stats = (
        tagged.where(F.col("marker") == 0)
        .groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("retained_users").alias("ret"),
            F.sum("cohort_size").alias("size"),
        )
    )
    bounds = rel_months.withColumn("prev_m", F.lag("m").over(Window.orderBy("m")))
    r = releases.select(
        "release_id", "released_at", "title", F.trunc(F.to_date("released_at"), "month").alias("m")
    ).join(bounds, "m", "inner")
    after = stats.select(
        F.col("anchor").alias("a_anchor"), F.col("n").alias("a_n"), F.col("ret").alias("a_ret"), F.col("size").alias("a_size")
    )
    before = stats.select(
        F.col("anchor").alias("b_anchor"), F.col("n").alias("b_n"), F.col("ret").alias("b_ret"), F.col("size").alias("b_size")
    )
    j = r.join(after, r["m"] == after["a_anchor"], "left").join(
        before, r["prev_m"].eqNullSafe(before["b_anchor"]), "left"
    )
    before_pct = round_half_up(pct_of("b_ret", "b_size"), 1)
    after_pct = round_half_up(pct_of("a_ret", "a_size"), 1)
    return j.select(
        "release_id",
        "released_at",
        "title",
        F.coalesce(F.col("b_n"), F.lit(0)).cast("long").alias("before_cohorts"),
        before_pct.alias("before_pct"),
        F.coalesce(F.col("a_n"), F.lit(0)).cast("long").alias("after_cohorts"),
        after_pct.alias("after_pct"),
        (after_pct - before_pct).alias("gap_pts"),
    )


def release_failure_shift(ev: DataFrame, releases: DataFrame, days: int = 28, passed: str = PASSED, failed: str = FAILED) -> DataFrame:
    """2FA failure share in the `days` days before and after each release.

    A range join done as an equi-join: each release window is expanded to
    the calendar dates it touches (a table of releases x (2*days+2) rows,
    broadcast after a size check), attempts join on their date, and the exact
    time bounds are applied after the join.
    """
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    t = F.col("released_at")
    windows = releases.select("release_id", F.lit("before").alias("side"), (t - span).alias("lo"), t.alias("hi")).unionByName(
        releases.select("release_id", F.lit("after").alias("side"), t.alias("lo"), (t + span).alias("hi"))
    )
    window_days = windows.select(
        "release_id", "side", "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("d")
    )
    attempts = ev.where(F.col("event_type").isin(passed, failed)).select(
        F.to_date("event_time").alias("d"), "event_time", (F.col("event_type") == failed).alias("is_failed")
    )
    hits = attempts.join(bounded_broadcast(window_days), "d", "inner").where(
        (F.col("event_time") >= F.col("lo")) & (F.col("event_time") < F.col("hi"))
    )
    counts = hits.groupBy("release_id").agg(
        F.count_if(F.col("side") == "before").alias("before_attempts"),
        F.count_if((F.col("side") == "before") & F.col("is_failed")).alias("before_failed"),
        F.count_if(F.col("side") == "after").alias("after_attempts"),
        F.count_if((F.col("side") == "after") & F.col("is_failed")).alias("after_failed"),
    )
    j = releases.select("release_id", "title").join(counts, "release_id", "left")
    z = F.lit(0).cast("long")
    ba, bf = F.coalesce("before_attempts", z), F.coalesce("before_failed", z)
    aa, af = F.coalesce("after_attempts", z), F.coalesce("after_failed", z)
    bp = round_half_up(ratio_pct(bf, ba), 2)
    ap = round_half_up(ratio_pct(af, aa), 2)
    return j.select(
        "release_id",
        "title",
        ba.alias("before_attempts"),
        bf.alias("before_failed"),
        bp.alias("before_failure_pct"),
        aa.alias("after_attempts"),
        af.alias("after_failed"),
        ap.alias("after_failure_pct"),
        (ap - bp).alias("shift_pts"),
    )
