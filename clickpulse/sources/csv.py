"""Raw clickstream as CSV, and an export of clean events that reads back without loss.

Times are written with six fraction digits, NULL as an empty field and empty
text as a quoted empty string, quotes doubled, so microseconds, NULLs and
long or non-ASCII feature names survive the round trip.

A quoted value may hold line breaks, so a line alone doesn't tell whether a
row begins there. Files are still read in splits, by many tasks each: a first
pass finds out which splits begin inside a quoted value, and rows that lie
across two splits are put together from their parts.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.sources.tables import CLICKSTREAM_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quoted value, up to its closing quote or the end of the line.
_QUOTED = re.compile(r'(?:^|,)"(?:[^"]+|"")*("?)')
_ARROW_TYPES = {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.TimestampNTZType(): pa.timestamp("us")}

EVENTS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
    ]
)


def write_events_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_clickstream_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw clickstream rows landed as CSV files with a header line and all columns."""
    return _read_csv(spark, path, CLICKSTREAM_SCHEMA)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, path, EVENTS_CSV_SCHEMA)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return parse_lines(csv_lines(spark.read, path), schema)


def csv_lines(reader, path: str) -> DataFrame:
    """The lines of CSV files and the split that each is from; reader is spark.read or spark.readStream with its options."""
    start = F.col("_metadata.file_block_start")
    split = [F.xxhash64("_metadata.file_path").alias("file"), start.alias("start"), (start + F.col("_metadata.file_block_length")).alias("end")]
    return reader.format("text").option("lineSep", "\n").load(path).select("value", *split)


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of CSV files, without their header, from what csv_lines read.

    Empty text is read as NULL. A row that doesn't fit the schema is an error.
    """
    after = _after_splits(lines)
    types = {f.name: _ARROW_TYPES[f.dataType] for f in schema.fields}

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, begins, ends, header in _pieces(batches, after):
            if begins and ends:
                yield from _parse(text, types, header)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start, _), text, begins, ends, header in _pieces(batches, after):
            if not (begins and ends):
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "begins": begins, "header": header, "text": text}])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                yield from _parse(text, types, False)

    rows = lines.mapInArrow(whole, schema)
    if any(is_open for splits in after.values() for *_, is_open in splits):
        number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("start", "begins"))
        found = lines.mapInArrow(parts, "file long, start long, begins boolean, header boolean, text string").withColumn("number", number)
        ordered = F.array_sort(F.collect_list(F.struct("start", "begins", "text"))).alias("parts")
        found = found.groupBy("file", "number").agg(F.max("header").alias("header"), ordered).where("not header")
        rows = rows.union(found.select(F.array_join("parts.text", "\n").alias("text")).mapInArrow(joined, schema))
    return rows


def _parse(text: str, types: dict[str, pa.DataType], header: bool) -> list[pa.RecordBatch]:
    data = (text.lstrip("\r\n") if header else text).encode()
    if not data.strip(b"\r\n"):
        return []
    return csv.read_csv(
        pa.BufferReader(data),
        csv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=list(types), skip_rows_after_names=int(header)),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(column_types=types, null_values=[""], strings_can_be_null=True),
    ).to_batches()


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, int], pa.Array]]:
    """((file, start, end) of a split, the next of its lines)."""
    for batch in batches:
        if batch.num_rows:
            splits = np.stack([batch[c].to_numpy() for c in ("file", "start", "end")])
            cuts = np.flatnonzero((splits[:, 1:] != splits[:, :-1]).any(axis=0)) + 1
            for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield tuple(splits[:, a].tolist()), batch["value"].slice(a, b - a)


def _quoted(lines: pa.Array) -> list[int]:
    return np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist()


def _pieces(batches: Iterator[pa.RecordBatch], after: dict[int, list[tuple[int, int, bool]]]) -> Iterator[tuple[tuple[int, int, int], str, bool, bool, bool]]:
    """(split, text, begins, ends, header): many whole rows, or the part of one that begins or ends in another split."""
    here, rest, is_open, begins, header = None, [], False, True, False
    for split, lines in _segments(batches):
        if split != here:
            if rest:
                yield here, "\n".join(rest), begins, False, header
            here, rest, is_open = split, [], _open_at(after.get(split[0], []), split[1])
            begins, header = not is_open, split[1] == 0
        texts, done = lines.to_pylist(), 0
        unfinished = 0 if is_open else None  # the line where the row begins that is still open
        for i in _quoted(lines):
            was_open, is_open = is_open, _open_after(texts[i], is_open)
            if is_open and not was_open:
                unfinished = i
            elif was_open and not is_open:
                unfinished = None
                if not begins:
                    yield here, "\n".join([*rest, *texts[: i + 1]]), False, True, False
                    rest, done, begins = [], i + 1, True
        if unfinished == 0:
            rest += texts
            continue
        text = "\n".join([*rest, *texts[done:unfinished]])
        rest = [] if unfinished is None else texts[unfinished:]
        if text.strip("\r\n"):
            yield here, text, True, True, header
            header = False
    if rest:
        yield here, "\n".join(rest), begins, False, header


def _open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted value is open at the end of a line, given whether one is at its start."""
    closing = _QUOTED.findall(f'"{line}' if is_open else line)
    return bool(closing) and not closing[-1]


def _after_splits(lines: DataFrame) -> dict[int, list[tuple[int, int, bool]]]:
    """By file: (start, end, whether a quoted value is open at the end) of each split with a quote, in order."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What a split begins with isn't known yet, so both cases are followed.
        ends: dict[tuple[int, int, int], tuple[bool, bool]] = {}
        for split, found in _segments(batches):
            closed, opened = ends.get(split, (False, True))
            for line in found.to_pylist():
                closed, opened = _open_after(line, closed), _open_after(line, opened)
            ends[split] = closed, opened
        for (file, start, end), (closed, opened) in ends.items():
            yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "end": end, "closed": closed, "opened": opened}])

    quoted = lines.where(F.contains("value", F.lit('"')))
    after: dict[int, list[tuple[int, int, bool]]] = {}
    for file, start, end, closed, opened in sorted(quoted.mapInArrow(follow, "file long, start long, end long, closed boolean, opened boolean").collect()):
        splits = after.setdefault(file, [])
        splits.append((start, end, opened if splits and splits[-1][2] else closed))
    return after


def _open_at(splits: list[tuple[int, int, bool]], start: int) -> bool:
    """Whether a quoted value is open where a split starts."""
    before = bisect_right(splits, start - 1, key=lambda split: split[0])
    if not before:
        return False
    _, end, is_open = splits[before - 1]
    if end > start:
        raise RuntimeError("The files were split differently in the second pass; read them again.")
    return is_open
