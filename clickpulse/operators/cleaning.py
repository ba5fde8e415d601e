"""Bronze to Silver: typing, normalisation, quarantine and event_id deduplication.

The Silver rule: per event_id keep the usable row with the earliest event time,
ties to the earliest ingested_at, then the smallest source_file. The winner is
found with one aggregation keyed by event_id. Few rows share an id, so rows
are dealt out by event_id first: collapsing copies inside each input split
would sort the whole split in memory, and leave nearly as many rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import norm, parse_event_time
from clickpulse.operators.profiling import repeated_rows
from clickpulse.sources.tables import CLICKSTREAM_SCHEMA, SILVER_COLUMNS

RAW_COLUMNS = [f.name for f in CLICKSTREAM_SCHEMA.fields]

# Quarantine reasons, in the order they are checked.
REASONS = ["no_user", "bad_time", "no_type"]


def classify(raw: DataFrame) -> DataFrame:
    """Raw rows plus parsed/normalised columns and the first failing check (NULL if usable)."""
    parsed = raw.select(
        *RAW_COLUMNS,
        parse_event_time("event_timestamp").alias("_event_time"),
        *[norm(c).alias(f"_{c}") for c in ("event_type", "feature_name", "platform", "plan_tier")],
    )
    # A step of its own, so that nothing is parsed once for the reason and once more for the value.
    return parsed.withColumn(
        "reason",
        F.when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("_event_time").isNull(), F.lit("bad_time"))
        .when(F.col("_event_type").isNull(), F.lit("no_type")),
    )


def usable_rows(raw: DataFrame) -> DataFrame:
    """Rows passing all checks, in Silver shape, before event_id deduplication."""
    c = classify(raw).where(F.col("reason").isNull())
    return c.select(
        "event_id",
        "user_id",
        F.col("_event_time").alias("event_time"),
        F.col("_event_type").alias("event_type"),
        F.col("_feature_name").alias("feature_name"),
        F.col("_platform").alias("platform"),
        F.col("_plan_tier").alias("plan_tier"),
        "ingested_at",
        "source_file",
    )


def _tie_break() -> list:
    cols = []
    for c in ["user_id", "event_type", "feature_name", "platform", "plan_tier"]:
        cols += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    return cols


def silver_rank() -> Column:
    """What ranks rows of one event_id; the smallest is the event.

    Rows still tied after (event_time, ingested_at, source_file) are copies
    that differ only in content; the tie goes to filled values before NULLs,
    column by column, so a copy with a blanked field never wins.
    """
    return F.struct("event_time", "ingested_at", "source_file", *_tie_break())


def keep_earliest(rows: DataFrame) -> DataFrame:
    """One row per event_id by the Silver rule; input and output have Silver columns."""
    winner = F.min(silver_rank()).alias("w")
    return rows.repartition("event_id").groupBy("event_id").agg(winner).select("event_id", *[f"w.{c}" for c in SILVER_COLUMNS[1:]])


def clean_events(raw: DataFrame) -> DataFrame:
    """Silver events: usable rows, one per event_id.

    Parsing and normalisation run once per raw row, in the projection that
    feeds the aggregation: unusable rows sort after usable ones inside the
    per-event_id minimum, and events whose best row is unusable are dropped
    after it. Filtering first would make the optimizer evaluate the parsing
    twice (in the filter and in the projection).
    """
    c = classify(raw).select(
        "event_id",
        "user_id",
        F.col("_event_time").alias("event_time"),
        F.col("_event_type").alias("event_type"),
        F.col("_feature_name").alias("feature_name"),
        F.col("_platform").alias("platform"),
        F.col("_plan_tier").alias("plan_tier"),
        "ingested_at",
        "source_file",
        F.col("reason").isNotNull().alias("unusable"),
    )
    winner = F.min(F.struct("unusable", "event_time", "ingested_at", "source_file", *_tie_break())).alias("w")
    best = c.repartition("event_id").groupBy("event_id").agg(winner).where(~F.col("w.unusable"))
    return best.select("event_id", *[f"w.{c}" for c in SILVER_COLUMNS[1:]])


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every raw row (copies included) that fails a check, unchanged, with its reason."""
    return classify(raw).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def data_quality_counts(raw: DataFrame) -> DataFrame:
    """Raw rows by cleaning outcome, as (check_name, rows).

    total_rows = no_user + bad_time + no_type + dropped_repeats + clean_events;
    exact_copies counts rows identical to an earlier row in every column.
    """
    of_reason = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    ids = classify(raw).groupBy("event_id").agg(F.count("*").alias("n"), *of_reason)
    usable = F.col("n") - sum((F.col(r) for r in REASONS), F.lit(0))
    # Only rows that share their event_id can be copies.
    shared = repeated_rows(raw)
    distinct = shared.distinct().select(F.count("*")).scalar()
    totals = ids.agg(
        F.sum("n").alias("total_rows"), *[F.sum(r).alias(r) for r in REASONS],
        F.sum(F.greatest(usable - 1, F.lit(0))).alias("dropped_repeats"),
        F.count_if(usable > 0).alias("clean_events"),
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("shared_rows"),
    )
    totals = totals.withColumn("exact_copies", F.coalesce("shared_rows", F.lit(0)) - distinct).drop("shared_rows").na.fill(0)
    return totals.unpivot([], totals.columns, "check_name", "rows").select("check_name", F.col("rows").cast("long").alias("rows"))


def bind_events(
    df: DataFrame,
    *,
    event_id: str,
    user: str,
    ts: str,
    event_type: str,
    feature: str | None = None,
    platform: str | None = None,
    segment: str | None = None,
) -> DataFrame:
    """Rename any event-shaped table into Silver columns so every operator can read it."""

    def opt(name: str | None, alias: str):
        return (F.col(name) if name else F.lit(None).cast("string")).alias(alias)

    return df.select(
        F.col(event_id).cast("long").alias("event_id"),
        F.col(user).cast("long").alias("user_id"),
        F.col(ts).cast("timestamp_ntz").alias("event_time"),
        F.col(event_type).cast("string").alias("event_type"),
        opt(feature, "feature_name"),
        opt(platform, "platform"),
        opt(segment, "plan_tier"),
        F.col(ts).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("string").alias("source_file"),
    )
