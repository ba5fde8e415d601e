"""How much the word use of a language's sources differs, exactly, by one-hot level products.

A source's share of a word depends only on how often it has the word. So the
divergence of two sources follows from their joint table: for each pair of
counts, how many words have the one here and the other there. Words are dealt
into blocks; a block is an indicator matrix with a column for each source and
count, and its product with its own transpose holds the joint tables of all
pairs at once. Each cell is priced once, in integers.

A word is a run of letters: ASCII letters in lower case and all characters
beyond ASCII. Null texts have no words; a null language or source is ''.
Repeated rows count each time. A source without words still has shares, and
so a divergence from the others.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

UNIT = 1_000_000_000
# Words counted in memory before a task passes them on, words of a block and columns of its matrix.
HELD_WORDS, BLOCK_WORDS, BLOCK_LEVELS = 400_000, 4096, 1024
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def count_words(docs: DataFrame) -> DataFrame:
    """Partial counts (lang, source, word, n, docs) of each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (words, docs) in counts.items():
                terms = list(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array(list(words.values()), pa.int64()), pa.array([docs[t] for t in terms], pa.int64()),
                    ],
                    ["lang", "source", "word", "n", "docs"],
                )
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                found = text.as_buffer().to_pybytes().translate(_LETTERS).split() if text.is_valid else ()
                if found:
                    words, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                    words.update(found)
                    docs.update(set(found))
            if sum(len(words) for words, _ in counts.values()) > HELD_WORDS:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(count, "lang string, source string, word string, n long, docs long")


class Prices:
    """Shares of words by source, in billionths, and what a difference between two shares counts."""

    def __init__(self, sources: list[str], totals: list[int], words: int):
        self.sources = sources
        self.room = [total + 2 * words for total in (*totals, sum(totals))]

    def share(self, place: int, count: int) -> int:
        """The share of a word with this count; the last place is the whole language."""
        return 1 + UNIT * (count + 2) // self.room[place]


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words by sources: the column of each count, and each column's source and count."""
    column, places, levels, first = np.empty(counts.shape, np.int64), [], [], 0
    for place in range(counts.shape[1]):
        own, at = np.unique(counts[:, place], return_inverse=True)
        column[:, place] = at + first
        places.append(np.full(len(own), place))
        levels.append(own)
        first += len(own)
    return column, np.concatenate(places), np.concatenate(levels)


def joint_prices(counts: np.ndarray, prices: Prices) -> np.ndarray:
    """The divergence of every two sources over these words (words by sources)."""
    sources = counts.shape[1]
    total = np.zeros((sources, sources), np.int64)
    todo = [counts[i : i + BLOCK_WORDS] for i in range(0, len(counts), BLOCK_WORDS)]
    while todo:
        block = todo.pop()
        column, place, level = _levels(block)
        if len(level) > BLOCK_LEVELS and len(block) > 1:
            todo += [block[: len(block) // 2], block[len(block) // 2 :]]
            continue
        marks = np.zeros((len(block), len(level)), np.float32)
        np.put_along_axis(marks, column, 1, axis=1)
        joint = marks.T @ marks  # whole numbers up to the block's words, so exact
        a, b = np.nonzero(joint)
        share = np.array([prices.share(*x) for x in zip(place.tolist(), level.tolist())], np.int64)
        value = price(share[a], share[b]) * joint[a, b].astype(np.int64)
        np.add.at(total, (place[a], place[b]), value)
    return total


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """lang, source, part, item, value, rank.

    Part 'pair' has a source's divergence from each other source of its
    language; part 'term' has the top words that it uses more than the
    language does. Only words in at least min_docs of a language's documents
    count. The result has a row for each pair of sources of a language, so
    a table of sources is small enough for the driver.
    """
    spark = docs.sparkSession
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(name(lang_col).alias("lang"), name(source_col).alias("source"), F.col(text_col).alias("text"))
    groups = stored(docs.select("lang", "source").distinct(), "sources")
    counts = count_words(docs).groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = counts.groupBy("lang", "word").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    words = stored(words.where(F.col("docs") >= min_docs).drop("docs"), "words")
    kept = {r["lang"]: r["count"] for r in words.groupBy("lang").count().collect()}
    totals = words.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    own: dict[str, list[tuple[str, int]]] = {}
    for lang, source, n in sorted(map(tuple, groups.join(totals, ["lang", "source"], "left").na.fill(0, ["n"]).collect())):
        own.setdefault(lang, []).append((source, n))
    prices = {lang: Prices(*map(list, zip(*sources)), kept[lang]) for lang, sources in own.items() if lang in kept}
    shared = spark.sparkContext.broadcast(prices)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list[tuple[int, bytes]]] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                rows = batch.filter(pa.array(langs == lang))
                known = shared.value[lang]
                place = {source: i for i, source in enumerate(known.sources)}
                lists = rows["counts"]
                held = lists.flatten()
                table = np.zeros((len(rows), len(place)), np.int64)
                at = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
                table[at, [place[s] for s in held.field("source").to_pylist()]] = held.field("n").to_numpy()
                pairs[lang] = pairs.get(lang, 0) + joint_prices(table, known)
                terms = [t.encode() for t in rows["word"].to_pylist()]
                whole = np.array([known.share(-1, n) for n in rows["total"].to_pylist()], np.int64)
                for k in range(len(place)):
                    level, back = np.unique(table[:, k], return_inverse=True)
                    share = np.array([known.share(k, n) for n in level.tolist()], np.int64)[back]
                    more = np.flatnonzero((table[:, k] > 0) & (share > whole))
                    value = price(share[more], whole[more])
                    if len(more) > top:
                        keep = value >= np.partition(value, -top)[-top]
                        more, value = more[keep], value[keep]
                    ranked = best.get((lang, k), []) + [(-int(v), terms[i]) for i, v in zip(more, value)]
                    best[lang, k] = sorted(ranked)[:top]
        found = []
        for lang, table in pairs.items():
            names = shared.value[lang].sources
            found += [(lang, a, "pair", b, int(table[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
            found += [(lang, a, "term", t.decode(), -v) for i, a in enumerate(names) for v, t in best.get((lang, i), [])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["lang", "source", "part", "item", "value"])

    # Words with like counts share a block, whose matrix then has few columns.
    ordered = words.repartitionByRange("lang", "total", "word").sortWithinPartitions("lang", "total")
    values = ordered.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    others = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    every = others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    sums = values.union(every).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return sums.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top)).withColumnsRenamed(
        {"lang": lang_col, "source": source_col}
    )
