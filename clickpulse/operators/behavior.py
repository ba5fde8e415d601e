"""User-level behaviour: dimensions, tiers, usage mix and profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import month_start, norm, pct_of, round_half_up, salted_sha256

SIGNUP = "signup"
FAILED = "login_2fa_failed"


def user_dimension(ev: DataFrame, signup: str = SIGNUP) -> DataFrame:
    """One row per user with a signup: first signup time, its month, tier then, signup count."""
    signups = ev.where(F.col("event_type") == signup)
    first = signups.groupBy("user_id").agg(
        F.min(F.struct("event_time", "event_id", "plan_tier")).alias("first"),
        F.count(F.lit(1)).alias("signup_count"),
    )
    return first.select(
        "user_id",
        F.col("first.event_time").alias("first_signup_time"),
        month_start("first.event_time").alias("signup_month"),
        F.col("first.plan_tier").alias("signup_tier"),
        "signup_count",
    )


def monthly_signups(dimension: DataFrame) -> DataFrame:
    """New users per signup month and tier; repeat_signups counts signups beyond each user's first."""
    return dimension.groupBy("signup_month", "signup_tier").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.sum(F.col("signup_count") - 1).cast("long").alias("repeat_signups"),
    )


def usage_mix(ev: DataFrame, dimension: str) -> DataFrame:
    """Events, distinct users and share of events per value of one column (NULL is a value).

    The total comes from a scalar subquery over the grouped result, so no
    window gathers rows into one partition and no join is needed.
    """
    grouped = ev.groupBy(dimension).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    total = grouped.select(F.sum("events")).scalar()
    return grouped.withColumn("share_pct", round_half_up(pct_of("events", total), 2))


def heaviest_users(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n users with most events (ties: smaller user_id), with rank and share of all events."""
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = counts.select(F.sum("events")).scalar()
    top = counts.orderBy(F.desc("events"), F.asc("user_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id")))
    return top.select(
        rank.cast("int").alias("rank"),
        "user_id",
        "events",
        round_half_up(pct_of("events", total), 2).alias("share_pct"),
    )


def tier_changes(ev: DataFrame) -> DataFrame:
    """Users whose events carry two or more tiers: first and latest tier, count, first change time.

    Events reduce to the first and last (time, event_id) per (user, tier) with
    a partial aggregation; the per-user step then sees at most one row per tier.
    """
    per_tier = (
        ev.where(F.col("plan_tier").isNotNull())
        .groupBy("user_id", "plan_tier")
        .agg(
            F.min(F.struct("event_time", "event_id")).alias("first_ev"),
            F.max(F.struct("event_time", "event_id")).alias("last_ev"),
        )
    )
    w = Window.partitionBy("user_id")
    per_tier = per_tier.withColumn("first_tier", F.min_by("plan_tier", "first_ev").over(w))
    out = per_tier.groupBy("user_id").agg(
        F.first("first_tier").alias("first_tier"),
        F.max_by("plan_tier", "last_ev").alias("latest_tier"),
        F.count(F.lit(1)).alias("tiers"),
        F.min(
            F.when(F.col("plan_tier") != F.col("first_tier"), F.col("first_ev.event_time"))
        ).alias("first_change_time"),
    )
    return out.where(F.col("tiers") >= 2)


def user_activity_summary(ev: DataFrame, sessions: DataFrame, failed: str = FAILED) -> DataFrame:
    """One profile row per active user, built from per-(user, day) partial aggregates."""
    daily = ev.groupBy("user_id", F.to_date("event_time").alias("d")).agg(
        F.min("event_time").alias("first_t"),
        F.max("event_time").alias("last_t"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == failed).alias("failed_n"),
        F.max(
            F.when(F.col("plan_tier").isNotNull(), F.struct("event_time", "event_id", "plan_tier"))
        ).alias("latest"),
    )
    users = daily.groupBy("user_id").agg(
        F.min("first_t").alias("first_event_time"),
        F.max("last_t").alias("last_event_time"),
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.size(F.collect_set(F.trunc("d", "month"))).cast("long").alias("active_months"),
        F.sum("failed_n").alias("failed_2fa"),
        F.max("latest").alias("latest"),
    )
    per_user_sessions = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    out = users.join(per_user_sessions, "user_id", "left")
    return out.select(
        "user_id",
        "first_event_time",
        "last_event_time",
        F.col("events").cast("long"),
        F.col("active_days").cast("long"),
        "active_months",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.col("failed_2fa").cast("long"),
        F.col("latest.plan_tier").alias("latest_tier"),
    )


def user_profiles_table(profiles_raw: DataFrame) -> DataFrame:
    """Deduplicated export: rows with equal user_id are copies, so distinct keeps one."""
    return profiles_raw.select(
        "user_id", "cohort_month", "signup_timestamp", norm("plan_tier").alias("plan_tier")
    ).distinct()


def signup_reconciliation(profiles: DataFrame, dimension: DataFrame) -> DataFrame:
    """Users on either side with both signup dates and tiers and a match status."""
    p = profiles.select(
        "user_id",
        F.to_date("signup_timestamp").alias("profile_signup_date"),
        F.col("plan_tier").alias("profile_tier"),
        F.lit(True).alias("in_profile"),
    )
    d = dimension.select(
        "user_id",
        F.to_date("first_signup_time").alias("event_signup_date"),
        F.col("signup_tier").alias("event_tier"),
        F.lit(True).alias("in_events"),
    )
    j = p.join(d, "user_id", "full_outer")
    status = (
        F.when(F.col("in_events").isNull(), F.lit("profile_only"))
        .when(F.col("in_profile").isNull(), F.lit("events_only"))
        .when(
            F.col("profile_signup_date").eqNullSafe(F.col("event_signup_date"))
            & F.col("profile_tier").eqNullSafe(F.col("event_tier")),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "user_id", "profile_signup_date", "event_signup_date", "profile_tier", "event_tier", status.alias("status")
    )


def pseudonymize(ev: DataFrame, salt: str) -> DataFrame:
    """Clean events with user_id replaced by a salted SHA-256 hex digest."""
    return ev.select(
        "event_id",
        salted_sha256("user_id", salt).alias("user_hash"),
        "event_time",
        "event_type",
        "plan_tier",
    )


def bernoulli_sample(ev: DataFrame, fraction: float, seed: int, key: str = "event_id") -> DataFrame:
    """Each row kept independently with probability fraction, decided by a seeded hash of its key.

    The draw depends only on (seed, key), so it is the same on rerun and after
    task retries, whatever the partitioning; the filter runs inside the scan
    stage with no shuffle of its own.
    """
    resolution = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(resolution))
    return ev.where(u < F.lit(int(round(fraction * resolution))))
