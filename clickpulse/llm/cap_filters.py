"""Near-duplicate vectors by spherical-cap filters.

Filter directions are sums of one code vector from each of a few random
codebooks, after a random rotation. A vector belongs to every filter whose
direction is nearly as close to it as the closest one, so each has some;
the product structure lets these be listed without scoring all of them.
Vectors that share a filter are compared exactly, in double precision. There
are more filters the more vectors there are, so that unrelated vectors seldom
share one at any size of the table.

Vectors that are null, empty, all zero or hold a null, NaN or infinite
component link with nothing. Vectors of different lengths never link. Rows
with the same id count as one vector.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.linking import components, link, tiles
from clickpulse.sources import ensure_checkpoint_dir

BOOKS = 3
# Filters for each distinct vector, and the fewest codes of a codebook.
FILTERS_PER_VECTOR, LEAST_CODES = 1, 20
# How much further than its closest filter the others of a vector may be, as a sum of the parts' cosines.
# A wider margin finds more of the pairs just above the threshold.
MARGIN = 0.15
TILE_ROWS = 2048


class ProductCaps:
    """The filters for vectors of one length."""

    def __init__(self, size: int, margin: float, codes: int, seed: int = 7):
        rng = np.random.default_rng([seed, size])
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        self.parts = np.array_split(np.arange(size), min(BOOKS, size))
        self.margin, self.codes = margin, codes
        self.books = []
        for part in self.parts:
            # A few codes cover all directions of a short part.
            book = rng.standard_normal((min(codes, 2 ** (2 * len(part) - 1)), len(part)))
            self.books.append(book / np.linalg.norm(book, axis=1, keepdims=True))

    def _scores(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        """The cosine of each part of a vector with each code."""
        turned = unit @ self.rotation
        for part, book in zip(self.parts, self.books):
            own = turned[:, part]
            yield own @ book.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-300)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that is about as close to a unit vector as its closest one."""
        row = np.arange(len(unit))
        code, short = np.zeros(len(unit), np.int64), np.zeros(len(unit))
        for own in self._scores(unit):
            # How far a choice of codes falls short of the best one; no later code makes up for it.
            gap = short[:, None] + (own.max(axis=1, keepdims=True) - own)[row]
            at, pick = np.nonzero(gap <= self.margin)
            row, code, short = row[at], code[at] * self.codes + pick, gap[at, pick]
        return row, code


@lru_cache(maxsize=8)
def _caps(size: int, margin: float, codes: int) -> ProductCaps:
    return ProductCaps(size, margin, codes)


def codes_for(vectors: int) -> int:
    """Codes of each codebook, for filters in proportion to the number of vectors."""
    return max(LEAST_CODES, math.ceil((FILTERS_PER_VECTOR * vectors) ** (1 / BOOKS)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit rows, in double precision."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    margin: float = MARGIN,
) -> DataFrame:
    """One row per vector: id, n_links (other vectors with at least this cosine), component_id, kept.

    component_id is the smallest id reachable over links, kept marks the row
    that has it. Rows with a null id are left out.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    vectors = vectors.where("id is not null").dropDuplicates(["id"])
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(~bad & F.exists("vector", lambda x: x != 0))
    # Equal vectors are compared once. The hash keeps the vectors themselves off the shuffle.
    sound = sound.withColumn("same_a", F.xxhash64("vector")).withColumn("same_b", F.xxhash64("vector", F.lit(1)))
    classes = (
        sound.groupBy("same_a", "same_b").agg(F.min("id").alias("id"), F.count("*").alias("weight")).checkpoint()
    )
    items = sound.select("id", "vector").join(classes.select("id", "weight"), "id").checkpoint()

    codes = codes_for(classes.count())
    step = max(1, 20_000 // codes)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                unit, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
                for i in range(0, len(unit), step):
                    row, code = _caps(size, margin, codes).decode(unit[i : i + step])
                    bucket = code + size * codes**BOOKS
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i + row]), pa.array(bucket)], ["id", "bucket"])

    def similar(tile: pa.Table) -> np.ndarray:
        unit = _matrix(tile["vector"])
        return unit @ unit.T >= threshold

    members = items.select("id", "vector").mapInArrow(decode, "id long, bucket long")
    found = link(tiles(members, items, TILE_ROWS), similar).checkpoint()
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined, "id", "left")
    of_class = classes.join(linked, "id", "left").select(
        "same_a", "same_b",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    of_vector = sound.select("id", "same_a", "same_b").join(of_class, ["same_a", "same_b"])
    component = F.coalesce("component_id", "id")
    return vectors.select("id").join(of_vector, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
