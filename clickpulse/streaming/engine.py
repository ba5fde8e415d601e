"""Micro-batch engine: landed files -> Silver, with what each batch changes.

The file source reads each landed file once and records progress in the
checkpoint, so a restart resumes after the last committed micro-batch. In
foreachBatch every micro-batch stores its quarantined rows, merges usable
rows into Silver by the Silver rule, and hands what changed to the refresh
functions. All of them store rows under the batch's number and replace them
if the batch runs again, so a stop at any point changes no result. Nothing is
dropped for lateness: a row that lands weeks late still updates every
affected result.
"""

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators.cleaning import RAW_COLUMNS, quarantined_rows, usable_rows
from clickpulse.plans.merge import Silver
from clickpulse.plans.store import read_batches, write_batch
from clickpulse.sources import CLICKSTREAM_SCHEMA, ensure_checkpoint_dir
from clickpulse.sources.csv import csv_lines, parse_lines
from clickpulse.streaming.refresh import Refresh


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1, file_format: str = "parquet") -> DataFrame:
    """Raw clickstream files as they land, oldest first: rows of Parquet files (declared schema), or lines of CSV files."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    if file_format == "csv":
        return csv_lines(reader, landing_dir)
    return reader.schema(CLICKSTREAM_SCHEMA).format(file_format).load(landing_dir)


def run_silver_stream(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    checkpoint_dir: str,
    refreshers: list[Refresh] | None = None,
    files_per_trigger: int = 1,
    available_now: bool = True,
    file_format: str = "parquet",
) -> None:
    """Run the ingest stream; with available_now it stops once all landed files are processed."""
    ensure_checkpoint_dir(spark)
    silver = Silver(f"{lake_dir}/silver")

    def process(batch: DataFrame, batch_id: int) -> None:
        if file_format == "csv":
            batch = parse_lines(batch, CLICKSTREAM_SCHEMA)
        write_batch(quarantined_rows(batch), f"{lake_dir}/quarantine", batch_id)
        changed = silver.merge(spark, usable_rows(batch), batch_id)
        for refresh in refreshers or []:
            refresh(spark, batch_id, changed, silver)

    writer = landing_stream(spark, landing_dir, files_per_trigger, file_format).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def read_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    schema = f"{CLICKSTREAM_SCHEMA.toDDL()}, reason string"
    return read_batches(spark, f"{lake_dir}/quarantine", schema).select(*RAW_COLUMNS, "reason")
