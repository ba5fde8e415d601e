"""Two-factor sign-in (2FA) friction metrics.

A login_2fa_challenge event is a passed challenge; a failed attempt emits only
login_2fa_failed. Rates are failed / (passed + failed) * 100.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import month_start, pct_of, ratio_pct, round_half_even, round_half_up, week_start

PASSED = "login_2fa_challenge"
FAILED = "login_2fa_failed"


def weekly_failure_rate(ev: DataFrame, passed: str = PASSED, failed: str = FAILED) -> DataFrame:
    """Every week with any event: challenges_issued, challenges_failed, two_fa_failure_rate_pct."""
    weekly = ev.groupBy(week_start("event_time").alias("week_start")).agg(
        F.count_if(F.col("event_type") == passed).alias("challenges_issued"),
        F.count_if(F.col("event_type") == failed).alias("challenges_failed"),
    )
    return weekly.withColumn(
        "two_fa_failure_rate_pct",
        round_half_up(
            ratio_pct("challenges_failed", F.col("challenges_issued") + F.col("challenges_failed")), 2
        ),
    )


def weekly_failure_pivot(ev: DataFrame, passed: str = PASSED, failed: str = FAILED) -> DataFrame:
    """Weeks with attempts: one count column per outcome and a ties-to-even rounded rate.

    The pivot values are given, so both columns always exist and Spark needs
    no extra job to discover them.
    """
    wide = (
        ev.where(F.col("event_type").isin(passed, failed))
        .groupBy(week_start("event_time").alias("week_start"))
        .pivot("event_type", [passed, failed])
        .count()
        .na.fill(0, [passed, failed])
    )
    rate = ratio_pct(F.col(failed), F.col(passed) + F.col(failed))
    return wide.select(
        "week_start",
        F.col(passed).cast("long").alias(passed),
        F.col(failed).cast("long").alias(failed),
        round_half_even(rate, 2).alias("failure_rate_pct"),
    )


def failure_rate_by_segment(
    ev: DataFrame, segments: tuple[str, ...] = ("platform", "plan_tier"), passed: str = PASSED, failed: str = FAILED
) -> DataFrame:
    """Weekly passed, failed and rate per segment combination (NULL is its own group)."""
    out = (
        ev.where(F.col("event_type").isin(passed, failed))
        .groupBy(week_start("event_time").alias("week_start"), *segments)
        .agg(
            F.count_if(F.col("event_type") == passed).alias("passed"),
            F.count_if(F.col("event_type") == failed).alias("failed"),
        )
    )
    return out.withColumn(
        "failure_rate_pct", round_half_up(ratio_pct("failed", F.col("passed") + F.col("failed")), 2)
    )


def repeat_failures(ev: DataFrame, passed: str = PASSED, failed: str = FAILED) -> DataFrame:
    """(user, week) with at least one failure: failed, passed, last_failure_at."""
    is_failed = F.col("event_type") == failed
    out = (
        ev.where(F.col("event_type").isin(passed, failed))
        .groupBy("user_id", week_start("event_time").alias("week_start"))
        .agg(
            F.count_if(is_failed).alias("failed"),
            F.count_if(~is_failed).alias("passed"),
            F.max(F.when(is_failed, F.col("event_time"))).alias("last_failure_at"),
        )
    )
    return out.where(F.col("failed") > 0)


def failure_exposed_retention(ev: DataFrame, failed: str = FAILED) -> DataFrame:
    """Next-month retention of users with a 2FA failure in a month against those without.

    The last observed month is left out: its next month is not observed yet.
    """
    month = month_start("event_time")
    sets = ev.groupBy("user_id").agg(
        F.collect_set(month).alias("months"),
        F.collect_set(F.when(F.col("event_type") == failed, month)).alias("failed_months"),
    )
    last_month = sets.select(F.max(F.array_max("months"))).scalar()
    rows = sets.select(
        "months", "failed_months", F.explode("months").alias("activity_month")
    ).where(F.col("activity_month") != last_month)
    rows = rows.select(
        "activity_month",
        F.array_contains("failed_months", F.col("activity_month")).alias("exposed"),
        F.array_contains("months", F.add_months("activity_month", 1)).alias("back"),
    )
    out = rows.groupBy("activity_month", "exposed").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("back").alias("retained_next")
    )
    return out.withColumn(
        "retention_next_pct", round_half_up(pct_of("retained_next", "active_users"), 1)
    )
