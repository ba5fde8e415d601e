"""Raw input tables, always read with declared (never inferred) schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICKSTREAM_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

USER_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cohort_month", T.DateType()),
        T.StructField("signup_timestamp", T.TimestampNTZType()),
        T.StructField("plan_tier", T.StringType()),
    ]
)

RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("released_at", T.TimestampNTZType()),
        T.StructField("version", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

KPI_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("grain", T.StringType()),
        T.StructField("owner_team", T.StringType()),
    ]
)

# Columns of a clean (Silver) event, in order.
SILVER_COLUMNS = [
    "event_id",
    "user_id",
    "event_time",
    "event_type",
    "feature_name",
    "platform",
    "plan_tier",
    "ingested_at",
    "source_file",
]


def table_path(base_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_clickstream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "clickstream"), CLICKSTREAM_SCHEMA)


def read_user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "user_profiles"), USER_PROFILES_SCHEMA)


def read_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "releases"), RELEASES_SCHEMA)


def read_kpi_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "kpi_targets"), KPI_TARGETS_SCHEMA)
