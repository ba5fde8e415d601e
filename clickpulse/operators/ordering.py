"""Global ordering with a dense 1-based position, without a single-partition window.

row_number() over an unpartitioned window would pull every row into one
task. Instead rows are range-partitioned and sorted within partitions; each
row's position inside its partition comes from monotonically_increasing_id
(partition index in the high bits, row index in the low bits), and a
prefix sum over the per-partition counts (one row per partition) gives the
offsets. The sorted data is checkpointed first so both passes see the same
partitioning even if a task is retried.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """df plus seq: the 1-based position in ascending keys order (keys must be a total order)."""
    # Without an explicit count, adaptive execution sizes the range partitions from the data.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    prior = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(prior, F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = ordered.join(F.broadcast(offsets), "_pid", "inner")
    return out.withColumn("seq", (F.col("_offset") + local + 1).cast("long")).drop("_pid", "_mid", "_offset")
