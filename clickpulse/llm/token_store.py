"""Token ids in a fixed number of bits each, in blocks that can be read anywhere.

A store is a folder of Parquet files with one row per block: whole
documents in ascending id order, their ids packed back to back in the fewest
bits that hold the vocabulary. Id number k of a block starts at bit
k * bits, so any range of it is unpacked on its own, as numpy arrays.

A null text has no ids but its end id. Documents with a null id come first;
rows with the same id are ordered by their text.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tokens import ID_TYPE, encoder, vocabulary_size

BLOCK_IDS = 1 << 16
_BLOCK = "part int, before long, bits int, ids long, docs array<long>, lengths array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids, each in its lowest bits, lowest bit first."""
    octets = np.ascontiguousarray(ids, ID_TYPE).view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a block; only their bytes are touched."""
    first = start * bits // 8
    octets = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    wide = np.zeros((stop - start, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, : bits // 8] = octets.reshape(-1, bits // 8)
    else:
        skip = start * bits % 8
        flat = np.unpackbits(octets, bitorder="little")[skip : skip + (stop - start) * bits]
        wide[:, : -(-bits // 8)] = np.packbits(flat.reshape(-1, bits), axis=1, bitorder="little")
    return wide.view(ID_TYPE).ravel()


def write_token_store(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, put end_id after each, and write the store to a new path."""
    bits = max(1, (max(vocabulary_size(vocabulary) - 1, end_id)).bit_length())
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        encode_text = encoder(vocabulary).encode
        ids, lengths, found = [], [], []

        def block() -> pa.RecordBatch:
            every = np.frombuffer(b"".join(found), ID_TYPE)
            row = [part, before, bits, len(every), ids, lengths, pack(every, bits)]
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = [column.split()[0] for column in _BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        size = 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                found.append(encode_text(text.as_py()) + end)
                ids.append(doc)
                lengths.append(len(found[-1]) // 4)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    before, size = before + size, 0
                    ids, lengths, found = [], [], []
        if ids:
            yield block()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, _BLOCK).write.parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, each with the number of ids in all blocks before it."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per written file.
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("n")).select("part", F.coalesce(earlier, F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("before"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            at = 0
            for doc, length in zip(row["docs"], row["lengths"]):
                yield doc, row["start"] + at, unpack(row["packed"], row["bits"], at, at + length)
                at += length


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, tokens) for every document; start counts the ids of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, start, ids in _documents(batches):
            yield pa.RecordBatch.from_arrays([pa.array([doc], pa.int64()), pa.array([start]), pa.array([ids.astype(np.int32)])], ["doc_id", "start", "tokens"])

    return _blocks(spark, path).mapInArrow(read, "doc_id long, start long, tokens array<int>")


def token_store_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) as read back, to compare a store with its source."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, start, len(ids), crc32(ids.tobytes())) for doc, start, ids in _documents([batch])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _blocks(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
