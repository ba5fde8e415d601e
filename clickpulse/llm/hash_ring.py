"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has virtual nodes on a ring; a row belongs to the next node
clockwise from its key's hash. A shard takes no more than its share of the
rows: what it can't take goes on clockwise to the next shard with room. All
shares are taken up, so row counts differ by one at most.

Only the row counts of the ring's places, a fixed number, are gathered to
decide how far rows move on. Null keys hash like any other value. Rows with
equal keys start at the same place and may be parted by a full shard. A place
that holds far more rows than others, since many share a key, is numbered in
parts by several tasks.
"""

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

PLACES = 1 << 14
# Rows of a place that one task numbers, unless places hold more on average.
PART_ROWS = 1_000_000
VIRTUAL_NODES = 64


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(place, shard) of all virtual nodes, clockwise. A new shard moves no node of another."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{k}") % PLACES, shard) for shard in range(shards) for k in range(virtual_nodes))


Part = tuple[int, int]


def settle(counts: dict[Part, int], shards: int, nodes: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(place, part, from_rank, to_rank, shard, slot): where the rows of each part of a place go, in order of their rank there."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    starts: dict[int, list[Part]] = {}
    for part in sorted(counts):
        at = bisect_left(nodes, (part[0], -1)) % len(nodes)
        starts.setdefault(at, []).append(part)
    waiting, out = [], []
    for step in range(2 * len(nodes)):
        at = step % len(nodes)
        if step < len(nodes):
            waiting += [(part, 0, counts[part]) for part in starts.get(at, ())]
        shard = nodes[at][1]
        # The latest arrivals are at home here; they go first.
        while waiting and taken[shard] < room[shard]:
            part, low, high = waiting.pop()
            stay = min(high - low, room[shard] - taken[shard])
            out.append((*part, low, low + stay, shard, taken[shard]))
            taken[shard] += stay
            if low + stay < high:
                waiting.append((part, low + stay, high))
    return out


def _counts(placed: DataFrame) -> dict[Part, int]:
    return {(r["_place"], r["_part"]): r["count"] for r in placed.groupBy("_place", "_part").count().collect()}


def assign_shards(rows: DataFrame, key: str, shards: int, part_rows: int = PART_ROWS) -> DataFrame:
    """rows with ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    Columns of rows with these names are replaced.
    """
    placed = rows.drop("shard", "slot").withColumns({"_place": F.pmod(F.xxhash64(key), F.lit(PLACES)).cast("int"), "_part": F.lit(0)})
    counts = _counts(placed)
    most = max(part_rows, 2 * sum(counts.values()) // PLACES)
    crowded = {place: -(-n // most) for (place, _), n in counts.items() if n > most}
    if crowded:
        # Fewer than PLACES parts in all. They are drawn once and written, so that equal rows are parted too.
        parts = rows.sparkSession.createDataFrame(list(crowded.items()), "_place int, _parts int")
        part = F.coalesce(F.floor(F.rand(1) * F.col("_parts")), F.lit(0)).cast("int")
        placed = stored(placed.drop("_part").join(F.broadcast(parts), "_place", "left").withColumn("_part", part).drop("_parts"), "places")
        counts = _counts(placed)
    moves = rows.sparkSession.createDataFrame(
        settle(counts, shards, ring_nodes(shards)), "_at int, _of int, _low long, _high long, shard int, _slot long"
    )
    own = [F.col(f"`{c}`") for c, kind in placed.dtypes if not kind.startswith("map") and c not in ("_place", "_part")]
    order = Window.partitionBy("_place", "_part").orderBy(F.xxhash64(F.col(key), F.lit(1)), *own)
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    here = (F.col("_place") == F.col("_at")) & (F.col("_part") == F.col("_of")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high"))
    # One row for each part of a place and each split: no more than the ring's places, parts and nodes together.
    out = ranked.join(F.broadcast(moves), here)
    return out.withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_low")).drop("_place", "_part", "_rank", "_at", "_of", "_low", "_high", "_slot")
