"""Removal of passages that occur in an earlier document or earlier in the same one.

A text is cut into lines, and these into units at sentence ends. Each line
and each unit is normalised (lower case, single spaces) and hashed; the
digests are grouped over the whole corpus, and the occurrence with the
smallest document id and position is the one that stays. A repeated line is
removed whatever its length, and so is a paragraph of such lines. Other
repeated units are removed if their run has at least ``min_words`` words, so
short sentences that lines share by chance stay where they are.

A null text stays null. Rows with the same id rank alike: none of them loses
a passage to another one. Rows with a null id are kept as they are.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import re
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

MIN_WORDS = 20
_UNIT = re.compile(r"[^.!?\n]*(?:[.!?]+\s*|\n\s*)|[^.!?\n]+")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def _line_digest(words: list[str]) -> int:
    """Differs from the digest of a unit with the same words: a sentence elsewhere does not make a line a repeat."""
    return _digest(" ".join(words) + "\n") if words else 0


def lines(text: str) -> Iterator[tuple[int, list[tuple[str, int, int]]]]:
    """Each line's digest and units: (unit as it stands, digest, words); the units of a text add up to it."""
    line, said = [], []
    for unit in _UNIT.findall(text):
        words = unit.lower().split()
        line.append((unit, _digest(" ".join(words)) if words else 0, len(words)))
        said += words
        if "\n" in unit:
            yield _line_digest(said), line
            line, said = [], []
    if line:
        yield _line_digest(said), line


def digests_of(text: str) -> Iterator[int]:
    """Of all lines and units with words."""
    for whole, line in lines(text):
        if whole:
            yield whole
        yield from (digest for _, digest, words in line if words)


def cut(text: str, elsewhere: set[int], min_words: int = MIN_WORDS) -> tuple[str, list[dict[str, int]]]:
    """The text without its repeated passages, and where these were (code points, end exclusive)."""
    marked, seen = [], set()
    for whole, line in lines(text):
        line_again = whole != 0 and (whole in elsewhere or whole in seen)
        seen.add(whole)
        for unit, digest, words in line:
            marked.append((unit, words, not words or digest in elsewhere or digest in seen, line_again))
            seen.add(digest)

    kept, removed, at = [], [], 0
    for again, run in groupby(marked, key=lambda unit: unit[2]):
        run = list(run)
        long = again and sum(words for _, words, _, _ in run) >= min_words
        for unit, _, _, line_again in run:
            end = at + len(unit)
            if not (long or line_again):
                kept.append(unit)
            elif removed and removed[-1]["end"] == at:
                removed[-1]["end"] = end
            else:
                removed.append({"start": at, "end": end})
            at = end
    return "".join(kept), removed


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """docs with the text cut, and ``removed``: the spans of the original text that are gone.

    A column of docs with that name is replaced.
    """
    docs = docs.drop("removed")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, again = [], [], []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = np.fromiter(digests_of(text.as_py()), np.int64)
                own, times = np.unique(own, return_counts=True)
                ids.append(np.full(len(own), doc))
                found.append(own)
                again.append(times > 1)
            if ids:
                columns = [pa.array(np.concatenate(x)) for x in (ids, found, again)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "again"])

    occurrences = stored(
        texts.where("id is not null and text is not null").mapInArrow(digests, "id long, digest long, again boolean"), "units"
    )
    first = (
        occurrences.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("digest", "first")
    )
    later = occurrences.join(first, "digest").where("id > first").select("id", "digest")
    within = occurrences.where("again").select("id", F.lit(None).cast("long").alias("digest"))
    repeats = later.union(within).groupBy("id").agg(F.collect_set("digest").alias("elsewhere"))

    names = docs.columns
    place = names.index(text_col)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, elsewhere in zip(batch[place], batch[len(names)]):
                text, elsewhere = text.as_py(), elsewhere.as_py()
                text, spans = (text, []) if text is None or elsewhere is None else cut(text, set(elsewhere), min_words)
                kept.append(text)
                removed.append(spans)
            columns = [batch[i] for i in range(len(names))]
            columns[place] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, _SPANS)], [f"c{i}" for i in range(len(names) + 1)])

    # Positional names keep any column of docs from clashing with the ones added here.
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    marked = plain.join(repeats.toDF("_id", "_elsewhere"), F.col(f"c{names.index(id_col)}") == F.col("_id"), "left").drop("_id")
    kinds = ", ".join(f"c{i} {kind}" for i, (_, kind) in enumerate(docs.dtypes))
    out = marked.mapInArrow(remove, f"{kinds}, c{len(names)} array<struct<start: long, end: long>>")
    return out.toDF(*names, "removed")
