"""Stored tables: written whole, or batch by batch, and known to Spark's catalog by name.

A table that is written whole gets a new folder each time, so that sessions
can write and read it at once; the newest complete folder is the table. A
table that grows is plain Parquet, partitioned by batch_id. A batch that runs
again replaces its own partition. What a batch takes back it writes down as a
row with change -1, and readers add up.
"""

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if something is stored at path. Errors other than its absence are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_version(df: DataFrame, path: str, *partition_by: str) -> str:
    """Store df as the whole table and return its folder; names sort by time."""
    version = f"{path}/{time.time_ns():020d}-{uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest folder of the table at path whose write is complete."""
    if not path_exists(spark, path):
        return None
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    names = sorted((f"{path}/{f.getPath().getName()}" for f in found), reverse=True)
    return next((name for name in names if path_exists(spark, f"{name}/_SUCCESS")), None)


def register(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make name in Spark's catalog stand for the Parquet files at path, and return them.

    Every session of the application can then query the table by name. A
    catalog without a metastore ends with the application; a later one calls
    this again. The files are never touched, and a table of that name that
    isn't a pointer to files of its own is left alone.
    """
    stored = spark.read.parquet(path)
    table = f"{spark.catalog.currentDatabase()}.{name}"  # with its database, since a view may have the same name
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} holds data of its own")
        if spark.table(table).schema == stored.schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return stored
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path, source="parquet")
    return stored


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    """Store df as all that this batch adds to the table at path."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch}")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What all batches wrote, or those before one, with their batch_id."""
    schema = f"{schema}, batch_id long"
    if not path_exists(spark, path):
        columns = [F.lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(schema)]
        return spark.range(1).where("false").select(*columns)  # known to be empty before it runs
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def current(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that were added (change 1) and not taken back (change -1)."""
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0").select(*columns)


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the rows of old into those of new: rows with change -1 or 1."""
    both = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("change").cast("int").alias("change")).where("change != 0")
