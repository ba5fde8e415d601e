"""Where jobs store their tables.

Stored tables (Silver, quarantine, Gold, exports) live under the lake root:
the session setting ``clickpulse.lake.dir`` when present, otherwise Spark's
warehouse directory. Both are shared storage on a cluster. Lineage is cut
with reliable checkpoints in ``spark.checkpoint.dir``; only when the session
names none is a folder under the lake root used.
"""

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "clickpulse.lake.dir"


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def source_tag(source_dir: str) -> str:
    """Short stable tag of an input folder, so lakes built from different inputs never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]


def lake_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Path of a stored table derived from the tables in source_dir."""
    return "/".join([lake_root(spark), f"src_{source_tag(source_dir)}", *parts])


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{lake_root(spark)}/_checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder; name one under the lake only if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet and read it back: later steps neither repeat its work nor depend on who did it."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
