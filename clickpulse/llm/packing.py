"""Packing of tokenised documents into sequences by a grouping genetic algorithm.

Only the number of pieces of each length matters for a packing, and there
are no more lengths than a sequence has tokens. A packing is therefore a
list of patterns (the lengths in a sequence) with the number of sequences
that follow each, whatever the size of the corpus. Islands evolve such
packings as Spark tasks: a crossover injects whole well-filled sequences of
both parents as far as the pieces last, and best-fits what is displaced.
After each epoch every island gets its neighbour's best packing.

A document longer than a sequence is cut from its end into full sequences;
its first piece may be shorter. A null text has only its end id.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.llm.tokens import ID_TYPE, encoder

ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 2, 6, 5
# Lengths in one sequence, longest first, and how many sequences are filled like that.
Packing = list[tuple[tuple[int, ...], int]]

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document, numbered within their task and length (part, nth)."""
    end = np.array([end_id], ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers, encode = TaskContext.get().partitionId(), Counter(), encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    length = stop - start
                    rows.append((doc, piece, start, length, crc32(ids[4 * start : 4 * stop]), part, numbers[length]))
                    numbers[length] += 1
                    start, piece = stop, piece + 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = [column.split()[0] for column in _PIECE.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, _PIECE)


def sequences(packing: Packing) -> int:
    return sum(times for _, times in packing)


def best_fit(left: np.ndarray, capacity: int, rng: np.random.Generator, chance: float) -> Packing:
    """Fill sequences from left (pieces by length, used up), each with the piece that leaves least room.

    With this chance a sequence's second piece is any that fits, for variety.
    """
    out = []
    while (lengths := np.flatnonzero(left)).size:
        pattern, room = [int(lengths[-1])], capacity - int(lengths[-1])
        used = Counter(pattern)
        while room:
            fits = lengths[: np.searchsorted(lengths, room, "right")]
            if len(pattern) == 1 and len(fits) and rng.random() < chance:
                fits = fits[: rng.integers(len(fits)) + 1]
            pick = next((int(x) for x in fits[::-1] if left[x] > used[int(x)]), 0)
            if not pick:
                break
            pattern.append(pick)
            used[pick] += 1
            room -= pick
        times = min(int(left[x]) // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= n * times
        out.append((tuple(pattern), times))
    return out


def cross(a: Packing, b: Packing, counts: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """A child with most of a's full sequences, then b's as far as pieces are left, then best fit."""
    left, child = counts.copy(), []
    for parent, share in ((a, 0.7), (b, 1.0)):
        for pattern, times in parent:
            if sum(pattern) == capacity and rng.random() < share:
                used = Counter(pattern)
                times = min(times, *(int(left[x]) // n for x, n in used.items()))
                if times:
                    for x, n in used.items():
                        left[x] -= n * times
                    child.append((pattern, times))
    return child + best_fit(left, capacity, rng, 0.3)


def evolve(counts: np.ndarray, capacity: int, seed: int, elite: list[Packing]) -> Packing:
    """One island's epoch: the best packing after a few generations."""
    rng = np.random.default_rng(seed)
    least = -(-int((counts * np.arange(len(counts))).sum()) // capacity)
    group = elite + [best_fit(counts.copy(), capacity, rng, 0.3 * k) for k in range(POPULATION - len(elite))]
    for _ in range(GENERATIONS):
        group.sort(key=sequences)
        if sequences(group[0]) == least:
            break
        a, b = rng.choice(len(group), 2, replace=False)
        group[-1] = min(group[-1], cross(group[min(a, b)], group[max(a, b)], counts, capacity, rng), key=sequences)
    return min(group, key=sequences)


def plan_packing(spark: SparkSession, counts: np.ndarray, capacity: int) -> Packing:
    """The islands' best packing of so many pieces by length."""
    best: list[list[Packing]] = [[] for _ in range(ISLANDS)]
    for epoch in range(EPOCHS):

        def island(batches: Iterator[pa.RecordBatch], epoch=epoch, best=best) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in batch["id"].to_pylist():
                    found = evolve(counts, capacity, epoch * ISLANDS + k, best[k])
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([json.dumps(found)])], ["id", "packing"])

        rows = spark.range(0, ISLANDS, 1, ISLANDS).mapInArrow(island, "id long, packing string").collect()
        own = {r["id"]: [(tuple(pattern), times) for pattern, times in json.loads(r["packing"])] for r in rows}
        best = [[own[k], own[(k + 1) % ISLANDS]] for k in range(ISLANDS)]
    return min(own.values(), key=sequences)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: document, piece, start, length, ids_crc32, sequence_id, offset."""
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, vocabulary, end_id, capacity, id_col, text_col), "pieces")
    in_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length
        counts[row["length"]] = row["n"]

    # Where the pieces of each length go, in order of their number.
    places, ranks, first = [], defaultdict(int), 0
    for pattern, times in plan_packing(spark, counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, ranks[length], ranks[length] + times, first, offset))
            ranks[length] += times
            offset += length
        first += times
    table = spark.createDataFrame(places, "length long, low long, high long, first long, offset long")

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.join(in_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])
    numbered = numbered.withColumn("rank", F.col("before") + F.col("nth"))
    # The table has a few rows for each pattern, and patterns don't grow with the corpus.
    placed = numbered.join(F.broadcast(table), "length").where("rank >= low and rank < high")
    return placed.select(
        F.col("doc_id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset",
    )
