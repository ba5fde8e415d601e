"""Shape of the log: totals, type counts, duplicates, lateness and per-user volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import month_start, pct_of, round_half_up, week_start

CONTENT_COLUMNS = ["user_id", "event_timestamp", "event_type", "feature_name", "platform", "plan_tier"]


def log_totals(raw: DataFrame, ev: DataFrame) -> DataFrame:
    """One row: raw_rows, clean_events, users, first_event_time, last_event_time."""
    raw_rows = raw.select(F.count(F.lit(1))).scalar()
    return ev.agg(
        F.count(F.lit(1)).alias("clean_events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    ).select(
        raw_rows.alias("raw_rows"), "clean_events", "users", "first_event_time", "last_event_time"
    )


def event_type_counts(ev: DataFrame) -> DataFrame:
    """Clean events per type, most frequent first, then by type."""
    return (
        ev.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc("event_type"))
    )


def weekly_event_type_counts(ev: DataFrame) -> DataFrame:
    return ev.groupBy(week_start("event_time").alias("week_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def user_active_months(ev: DataFrame) -> DataFrame:
    return ev.groupBy("user_id", month_start("event_time").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("events")
    )


def user_cohort_assignment(ev: DataFrame) -> DataFrame:
    """Per user: cohort month (month of the earliest event), first and last time, active months."""
    monthly = ev.groupBy("user_id", month_start("event_time").alias("m")).agg(
        F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t")
    )
    out = monthly.groupBy("user_id").agg(
        F.min("first_t").alias("first_event_time"),
        F.max("last_t").alias("last_event_time"),
        F.count(F.lit(1)).alias("active_months"),
    )
    return out.select(
        "user_id",
        month_start("first_event_time").alias("cohort_month"),
        "first_event_time",
        "last_event_time",
        "active_months",
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """All raw rows whose event_id has more than one.

    Ids are counted first, so rows that occur once never cross a shuffle
    with all of their columns.
    """
    repeated = raw.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return raw.join(repeated.select(F.col("event_id").alias("id")), F.col("event_id").eqNullSafe(F.col("id")), "left_semi")


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Raw event ids in more than one row: copies, files, distinct contents, ingest range."""
    return repeated_rows(raw).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.size(F.collect_set("source_file")).cast("long").alias("files"),
        F.size(F.collect_set(F.struct(*CONTENT_COLUMNS))).cast("long").alias("contents"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


# Lateness buckets (ingested_at - event_time): name and exclusive upper bound.
LATENESS_BUCKETS = [
    ("under_5m", "5 MINUTES"),
    ("under_1h", "1 HOUR"),
    ("under_1d", "24 HOURS"),
    ("under_7d", "7 DAYS"),
]


def late_arrival_profile(ev: DataFrame) -> DataFrame:
    """Clean events per lateness bucket with their share."""
    ing, t = F.col("ingested_at"), F.col("event_time")
    bucket = F.when(ing < t, F.lit("early"))
    for name, bound in LATENESS_BUCKETS:
        bucket = bucket.when(ing < t + F.expr(f"INTERVAL {bound}"), F.lit(name))
    bucket = bucket.otherwise(F.lit("over_7d"))
    grouped = ev.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    total = grouped.select(F.sum("events")).scalar()
    return grouped.withColumn("share_pct", round_half_up(pct_of("events", total), 2))


def events_per_user_quantiles(
    ev: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Per month: approximate quantiles of events per active user, exact users and maximum."""
    per_user = ev.groupBy(month_start("event_time").alias("event_month"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    monthly = per_user.groupBy("event_month").agg(
        F.percentile_approx("n", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("users"),
        F.max("n").alias("max_events"),
    )
    exploded = monthly.select("event_month", F.posexplode("values").alias("i", "events"), "users", "max_events")
    return exploded.select(
        "event_month",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        F.col("events").cast("long").alias("events"),
        "users",
        "max_events",
    )
