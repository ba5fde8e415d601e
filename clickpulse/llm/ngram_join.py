"""Jaccard self-join of texts on word n-grams by banded min-hashes.

Texts with equal gram sets form a class. One text of each class gets a
min-hash signature, cut into bands; classes that agree on a whole band are
compared on their full gram sets. Band and row counts follow from the recall
wanted at the threshold.

Texts without words (null, empty, punctuation) are similar to nothing, not
even to each other. Texts of fewer than five words match equal texts only.
Rows with the same id count as one document, with one of their texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.linking import components, link, shared_counts, tiles
from clickpulse.llm.shingles import GRAM_WORDS, gram_hashes, hash_factors, min_hashes, mix, word_hashes
from clickpulse.sources import ensure_checkpoint_dir

TILE_ROWS = 2048


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at the threshold with this probability."""
    best = (max_hashes, 1)
    for rows in range(1, 17):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def signatures(docs: DataFrame, bands: int, rows: int, words: int = GRAM_WORDS) -> DataFrame:
    """(id, same_a, same_b, bands) for every text with words; equal gram sets have equal (same_a, same_b)."""
    factors = hash_factors(bands * rows, seed=1)
    weights = hash_factors(rows, seed=2)
    place = np.arange(bands, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, same, found = [], [], []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                grams = np.unique(gram_hashes(word_hashes(text.as_py()), words))
                if len(grams):
                    ids.append(doc)
                    same.append((grams.sum(), mix(grams).sum()))
                    least = min_hashes(grams, factors).reshape(bands, rows)
                    found.append(mix((least * weights).sum(axis=1) + place))
            if ids:
                a, b = np.array(same, np.uint64).view(np.int64).T
                flat = pa.array(np.concatenate(found).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * bands), flat)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(a), pa.array(b), lists], ["id", "same_a", "same_b", "bands"])

    return docs.mapInArrow(sign, "id long, same_a long, same_b long, bands array<long>")


def ngram_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    words: int = GRAM_WORDS,
    recall: float = 0.999,
) -> DataFrame:
    """One row per document: id, class_id (smallest id reachable over links), n_links, copy_of.

    n_links counts all other documents with a Jaccard similarity of at least
    the threshold. copy_of is the smallest id with the same grams. Documents
    with a null id are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    bands, rows = choose_bands(threshold, recall)
    signed = signatures(docs, bands, rows, words).dropDuplicates(["id"]).checkpoint()
    classes = signed.groupBy("same_a", "same_b").agg(
        F.min("id").alias("copy_of"), F.count("*").alias("weight"), F.min("bands").alias("bands")
    )
    classes = classes.select("same_a", "same_b", F.col("copy_of").alias("id"), "weight", "bands").checkpoint()
    members = classes.select("id", F.explode("bands").alias("bucket"))

    def similar(tile: pa.Table) -> np.ndarray:
        sets = [np.unique(gram_hashes(word_hashes(text.as_py()), words)) for text in tile["text"]]
        size = np.array([len(s) for s in sets], np.float64)
        common = shared_counts(sets).astype(np.float64)
        return common >= threshold * (size[:, None] + size - common) - 1e-9

    tiled = tiles(members, docs, TILE_ROWS).join(classes.select("id", "weight"), "id")
    found = link(tiled, similar).checkpoint()
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined, "id", "left")
    of_class = classes.join(linked, "id", "left").select(
        "same_a", "same_b", F.col("id").alias("copy_of"),
        F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    worded = signed.select("id", "same_a", "same_b").join(of_class, ["same_a", "same_b"]).drop("same_a", "same_b")
    return (
        docs.select("id").distinct().join(worded, "id", "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("copy_of", "id").alias("copy_of"),
        )
    )
