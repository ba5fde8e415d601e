"""Exact k-means on integer vectors, with most distances ruled out by a few rotated coordinates.

Vectors become integers, so that every distance, sum and mean is exact. They
are stored once with their leading coordinates on the principal axes of the
data and the norm of what is left. The distance between leading coordinates
plus the squared difference of those norms is never more than the whole
distance, so only centroids whose bound does not exceed the distance to the
most likely one are compared in full.

Vectors of another length, null vectors and those with a null, NaN or
infinite component are left out, as are components of 2**26 / scale or more,
whose squared distances don't fit in 64 bits. Repeated rows count each time.
Ties go to the smaller cluster number.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

LEADING = 16
_LIMIT = 2**26
_ITEM = "id long, whole array<long>, lead array<double>, rest double"


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), size)


class Axes:
    """The principal axes of all vectors, leading ones first, from sums that Spark adds up."""

    def __init__(self, vectors: DataFrame, size: int, leading: int):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size + 1))
            for batch in batches:
                rows = np.pad(_matrix(batch["whole"], size, np.float64), ((0, 0), (0, 1)), constant_values=1.0)
                total += rows.T @ rows
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "total"])

        parts = vectors.select("whole").mapInArrow(sums, "place int, total double")
        total = np.zeros((size + 1) ** 2)
        for place, value in parts.groupBy("place").agg(F.sum("total")).collect():  # one row for each pair of components
            total[place] = value
        total = total.reshape(size + 1, size + 1)
        count = max(total[-1, -1], 1.0)
        self.mean = total[-1, :-1] / count
        spread = total[:-1, :-1] / count - np.outer(self.mean, self.mean)
        self.lead = np.linalg.eigh(spread)[1][:, ::-1][:, :leading]

    def project(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the norm of the rest."""
        centred = rows - self.mean
        lead = centred @ self.lead
        return lead, np.linalg.norm(centred - lead @ self.lead.T, axis=1)


class Assigner:
    """The nearest of some centroids for many vectors at a time."""

    def __init__(self, axes: Axes, centroids: np.ndarray):
        self.centroids = centroids
        self.lead, self.rest = axes.project(centroids.astype(np.float64))

    def nearest(self, whole: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cluster, squared distance) for each row."""
        squares = (lead**2).sum(axis=1)[:, None] + (self.lead**2).sum(axis=1)
        bound = squares - 2 * lead @ self.lead.T + (rest[:, None] - self.rest) ** 2
        best = bound.argmin(axis=1)
        least = ((whole - self.centroids[best]) ** 2).sum(axis=1)
        # Rounding may lift a bound a little above the distance that it bounds.
        slack = 1e-6 + 1e-9 * (squares + (rest[:, None] + self.rest) ** 2)
        open_ = bound <= least[:, None] + slack
        open_[np.arange(len(whole)), best] = False
        for cluster in np.flatnonzero(open_.any(axis=0)):
            rows = np.flatnonzero(open_[:, cluster])
            found = ((whole[rows] - self.centroids[cluster]) ** 2).sum(axis=1)
            closer = (found < least[rows]) | ((found == least[rows]) & (cluster < best[rows]))
            best[rows[closer]], least[rows[closer]] = cluster, found[closer]
        return best, least


def _chunks(batches: Iterator[pa.RecordBatch], size: int, clusters: int) -> Iterator[tuple[np.ndarray, ...]]:
    step = max(1, 2_000_000 // max(clusters, size))
    for batch in batches:
        for i in range(0, len(batch), step):
            part = batch.slice(i, step)
            lead = part["lead"]
            yield part["id"], _matrix(part["whole"], size, np.int64), _matrix(lead, len(lead[0]), np.float64), part["rest"].to_numpy()


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    leading: int = LEADING,
) -> DataFrame:
    """One row per vector kept: id, cluster, distance, cluster_inertia, inertia, centroid.

    A component x counts as floor(scale * x). The first centroids are the
    vectors whose ids, written after the seed and a colon, have the smallest
    SHA-256 hashes. Each round moves a centroid to the mean of its vectors,
    rounded down; one without vectors stays. Distances are squared.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    sound = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < _LIMIT / scale))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(vector.isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), whole.alias("whole"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [r["whole"] for r in kept.orderBy(F.col("id").isNull(), order, "whole").limit(clusters).collect()]
    if not first:
        return kept.selectExpr("id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "whole AS centroid").toDF(
            id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
        )
    axes = Axes(kept, size, min(leading, size))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = axes.project(_matrix(batch["whole"], size, np.float64))
            ends = pa.array(np.arange(0, lead.size + 1, lead.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["whole"], pa.ListArray.from_arrays(ends, pa.array(lead.ravel())), pa.array(rest)], ["id", "whole", "lead", "rest"]
            )

    items = stored(kept.mapInArrow(project, _ITEM), "vectors")
    centroids = np.array(first, np.int64)
    for _ in range(rounds):
        assigner = Assigner(axes, centroids)

        def sums(batches: Iterator[pa.RecordBatch], assigner=assigner) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(assigner.centroids), size + 1), np.int64)
            for _, own, lead, rest in _chunks(batches, size, len(total)):
                cluster, _ = assigner.nearest(own, lead, rest)
                order = np.argsort(cluster, kind="stable")
                used, starts = np.unique(cluster[order], return_index=True)
                total[used, :size] += np.add.reduceat(own[order], starts, axis=0)
                total[used, size] += np.diff([*starts, len(order)])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

        totals = items.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
        table = np.zeros((len(centroids), size + 1), object)
        for place, value in totals.collect():  # one row for each component of each centroid
            table[divmod(place, size + 1)] = int(value)
        for cluster in np.flatnonzero(table[:, size]):
            centroids[cluster] = table[cluster, :size] // table[cluster, size]

    assigner = Assigner(axes, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own, lead, rest in _chunks(batches, size, len(centroids)):
            cluster, distance = assigner.nearest(own, lead, rest)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = stored(items.mapInArrow(assign, "id long, cluster int, distance long"), "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    final = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    of_cluster = inertia.join(final, "cluster").withColumn("inertia", inertia.select(F.sum("cluster_inertia")).scalar())
    # One row for each cluster.
    return found.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
