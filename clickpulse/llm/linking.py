"""Links between items that share a bucket, and the components they form.

Items are put into buckets by some locality-sensitive hash. Similar items
share at least one bucket with high probability, so only items of the same
bucket are compared. A bucket of any size is cut into tiles of bounded size,
each compared by one task as a matrix; a tile reports sums for each item and
a spanning forest, never a row for each pair.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.sources import ensure_checkpoint_dir

_TILE = ["bucket", "low", "high"]
# Tasks that share the rows of one component.
COMPONENT_PARTS = 64


def shared_counts(values: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common; sets hold no value twice."""
    owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
    _, column, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    keep = times[column] > 1
    owner, column = owner[keep], column[keep]
    common = np.zeros((len(values), len(values)), np.float32)
    if len(owner):
        _, column = np.unique(column, return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, column[-1] + 1, 2048):
            start, stop = np.searchsorted(column, [first, first + 2048])
            held = np.zeros((len(values), 2048), np.float32)
            held[owner[start:stop], column[start:stop] - first] = 1
            common += held @ held.T
    return common


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each item of a tile the first item that it is connected with."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def tiles(members: DataFrame, items: DataFrame, tile_rows: int) -> DataFrame:
    """The rows of items, once for each tile that compares them.

    members (id, bucket) may repeat rows. Buckets with the same members count
    once. A bucket of n items is dealt into blocks of about tile_rows items,
    and each two blocks meet in one tile. ``buckets`` lists all of an item's
    buckets, so that a pair that meets in several counts in the first only.
    """
    members = members.select("id", "bucket").distinct()
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b"))
        .where("n > 1")
        .groupBy("n", "a", "b")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    kept = members.join(sizes, "bucket").checkpoint()
    of_item = kept.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    blocks = F.ceil(F.col("n") / tile_rows).cast("int")
    dealt = (
        kept.withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return dealt.join(items.join(of_item, "id").dropDuplicates(["id"]), "id")


def link(tiled: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the rows of each tile: (id, links, root) for each item that has links there.

    similar gets a tile's rows and returns a square matrix of booleans. links
    adds up the partners' ``weight``; root is an item of the same component.
    """

    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        block, bucket = rows["block"].to_numpy(), rows["bucket"][0].as_py()
        linked = similar(rows)
        np.fill_diagonal(linked, False)
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            linked &= block[:, None] != block
        if not linked.any():
            return None
        buckets = rows["buckets"].combine_chunks()
        flat, ends = buckets.values.to_numpy(), buckets.offsets.to_numpy()
        earlier = [own[own < bucket] for own in (flat[i:j] for i, j in zip(ends, ends[1:]))]
        if sum(map(bool, map(len, earlier))) > 1:
            linked &= shared_counts(earlier) == 0
        some = linked.any(axis=1)
        ids = rows["id"].to_numpy()
        return ids[some], (linked @ rows["weight"].to_numpy())[some], ids[_forest(linked)][some]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            keys = np.stack([rows[k].to_numpy() for k in _TILE])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]) if len(rows) else []
            yield from results(rows, starts)
            rest = rows.slice(starts[-1]) if len(starts) else None
        if rest is not None:
            yield from results(rest, [0, len(rest)])

    def results(rows: pa.Table, starts: list[int]) -> Iterator[pa.RecordBatch]:
        found = [x for i, j in zip(starts, starts[1:]) if j - i > 1 and (x := compare(rows.slice(i, j - i)))]
        if found:
            ids, links, roots = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(roots)], ["id", "links", "root"])

    return tiled.repartition(*_TILE).sortWithinPartitions(*_TILE).mapInArrow(run, "id long, links long, root long")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in edges (a, b); the component is its smallest id.

    Each round joins every node to one neighbour and merges the two, so that
    chains and stars shrink alike. The first round prefers small ids, later
    ones a new random order. Nothing is gathered on one machine.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a != b").distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        order = (lambda c: F.struct(F.col(c).alias("rank"), F.col(c).alias("to"))) if not turn else (
            lambda c, turn=turn: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("to"))
        )
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["to"].alias("to")).checkpoint()
        labels = (
            labels.join(parent.withColumnRenamed("a", "root"), "root", "left")
            .select("id", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        edges = (
            edges.join(parent, "a").select(F.col("to").alias("from"), "b")
            .join(parent.withColumnRenamed("a", "b"), "b")
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
            .where("a != b").distinct().checkpoint()
        )
        turn += 1
    # A component may hold a third of all ids, so its rows are dealt into parts, each with the component's smallest id.
    labels = labels.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(COMPONENT_PARTS)))
    parts = labels.groupBy("root", "part").agg(F.min("id").alias("least")).checkpoint()
    smallest = parts.groupBy("root").agg(F.min("least").alias("component"))
    of_part = parts.select("root", "part").join(smallest, "root")
    return labels.join(of_part, ["root", "part"]).select("id", "component")
