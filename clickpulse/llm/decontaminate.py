"""Short test items inside long documents, by size-partitioned min-hash containment.

Test items are partitioned by size. For each partition a document is seen
through overlapping windows about twice as long as its items, so that an
item lies whole in some window and resembles it, however long the document
is. Items that share a min-hash with a window are verified: the share of the
item's grams that the document holds must reach the threshold.

Items of fewer than five words are looked for as one gram of that many
words. Null texts and texts without words contain nothing and are contained
nowhere. Repeated document rows give repeated results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.shingles import GRAM_WORDS, gram_hashes, hash_factors, word_hashes

HASHES = 40
# Items that are compared in one pass over the documents, and their characters; some 50 MB in each task.
ITEMS_PER_PASS, CHARS_PER_PASS = 20_000, 20_000_000
_SLOTS = np.uint64((1 << 20) - 1)


def _slot(values: np.ndarray) -> np.ndarray:
    """Middle bits, which spread evenly even for the least of many hashes."""
    return (values >> np.uint64(24)) & _SLOTS


class ItemIndex:
    """Min-hashes of a bounded set of items, by gram length and size."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.factors = hash_factors(HASHES, seed=3)
        self.ids, self.grams, places = [], [], {}
        for item, text in items:
            words = word_hashes(text)
            if len(words):
                grams = np.unique(gram_hashes(words))
                level = max(0, math.ceil(math.log2(len(grams))))
                places.setdefault((min(GRAM_WORDS, len(words)), level), []).append(len(self.ids))
                self.ids.append(item)
                self.grams.append(grams)
        self.partitions: dict[int, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]] = {}
        for (length, level), own in sorted(places.items()):
            least = np.concatenate([(self.factors[:, None] * self.grams[i]).min(axis=1) for i in own])
            order = np.argsort(least)
            taken = np.zeros(int(_SLOTS) + 1, bool)
            taken[_slot(least)] = True
            self.partitions.setdefault(length, []).append((level, taken, least[order], np.repeat(own, HASHES)[order]))

    def _minima(self, grams: np.ndarray, width: int) -> np.ndarray:
        """The least value of each hash function over every run of width grams."""
        step = max(1, 8192 // width) * width
        runs = []
        for i in range(0, len(grams), step):
            part = self.factors[:, None] * grams[i : i + step]
            runs.append(np.minimum.reduceat(part, np.arange(0, part.shape[1], width), axis=1) if width > 1 else part)
        return np.concatenate(runs, axis=1)

    def find(self, text: str | None, threshold: float) -> list[tuple[int, float]]:
        """(item, share of its grams) for all items that the text contains."""
        words, found = word_hashes(text), []
        for length, partitions in self.partitions.items():
            if len(words) < length:
                continue
            grams = gram_hashes(words, length)
            least, width = None, 0
            candidates: set[int] = set()
            for level, taken, values, owners in partitions:
                if least is None:
                    least, width = self._minima(grams, 1 << level), 1 << level
                while width < 1 << level:
                    least = np.minimum(least[:, ::2], np.pad(least[:, 1::2], ((0, 0), (0, least.shape[1] % 2)), constant_values=np.iinfo(np.uint64).max))
                    width *= 2
                windows = np.minimum(least[:, 1:], least[:, :-1]) if least.shape[1] > 1 else least
                seen = np.unique(windows[taken[_slot(windows)]])
                start, stop = np.searchsorted(values, seen, "left"), np.searchsorted(values, seen, "right")
                for i in np.flatnonzero(stop > start):
                    candidates.update(owners[start[i] : stop[i]].tolist())
            for i in sorted(candidates):
                share = float(np.isin(self.grams[i], grams).mean())
                if share >= threshold:
                    found.append((self.ids[i], share))
        return found


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """(id, item id, containment) for every document that contains at least this share of an item's grams.

    Items are read in passes of bounded size; only one pass at a time is held in memory.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).distinct()
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(count / ITEMS_PER_PASS), math.ceil(chars / CHARS_PER_PASS))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item long, containment double"
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (doc, item, share)
                    for doc, text in zip(batch["id"].to_pylist(), batch["text"])
                    for item, share in index.value.find(text.as_py(), threshold)
                ]
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item", "containment"])

        part = texts.mapInArrow(find, schema)
        out = part if out is None else out.union(part)
    return out.toDF(id_col, item_col, "containment")
