"""Allow and block rules for URLs, matched all at once by a bit-parallel automaton.

Rules are globs over the canonical URL, which is its host and path: ``*``
stands for any characters but a slash, ``**`` for any at all. All globs are
packed into one Shift-And mask of as many 64-bit words as they need; each
byte of a URL moves every glob on in a few word operations, for all URLs of
a batch together.

The host is what follows the first ``://``, with A to Z in lower case; the
path goes on to the query or fragment. Both are empty for a null URL or one
without ``://``, and such a URL fits no rule.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts like this."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


class GlobAutomaton:
    """Finds for each string the first glob that fits it."""

    def __init__(self, globs: list[str]):
        starts, loops, steps, ends = [], [], [], {}
        at = 0
        for number, glob in enumerate(globs):
            starts.append(at)
            text = glob.encode()
            i = 0
            while i < len(text):
                if text[i] == ord("*"):
                    double = text[i : i + 2] == b"**"
                    loops.append((at, double))
                    i += 1 + double
                else:
                    at += 1
                    steps.append((at, text[i]))
                    i += 1
            ends[at] = number
            at += 1
        self.words = at // 64 + 1
        self.start, self.accept = self._mask(starts), self._mask(ends)
        self.step = np.zeros((256, self.words), np.uint64)
        self.loop = np.zeros((256, self.words), np.uint64)
        for bit, byte in steps:
            self.step[byte] |= self._mask([bit])
        for bit, double in loops:
            self.loop[[b for b in range(256) if double or b != ord("/")]] |= self._mask([bit])
        self.glob_of_bit = np.full(self.words * 64, -1)
        self.glob_of_bit[list(ends)] = list(ends.values())

    def _mask(self, bits: Iterator[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """The number of the first glob that fits each text, or -1."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        if not len(texts):
            return np.zeros(0, np.int64)
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        octets = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        order = np.argsort(ends[:-1] - ends[1:], kind="stable")  # longest first
        begin, length = ends[:-1][order], np.diff(ends)[order]
        state = np.tile(self.start, (len(texts), 1))
        for k in range(int(length[0])):
            n = np.searchsorted(-length, -k)  # texts longer than k
            byte, now = octets[begin[:n] + k], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.loop[byte])
        hits = state & self.accept
        word = (hits != 0).argmax(axis=1)
        bits = hits[np.arange(len(hits)), word]
        lowest = np.where(bits > 0, np.log2(np.maximum(bits & (~bits + np.uint64(1)), 1).astype(np.float64)), 0).astype(np.int64)
        found = np.empty(len(texts), np.int64)
        found[order] = np.where(bits > 0, self.glob_of_bit[word * 64 + lowest], -1)
        return found


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """pages with host, path, rule (the longest that fits, else null) and verdict (the rule's, else ``otherwise``).

    Columns of pages with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    ranked = sorted(rules, key=lambda r: (-len(r.name), r))
    globs = [(glob, rule) for rule in ranked for glob in rule.globs]
    automaton = GlobAutomaton([glob for glob, _ in globs])
    names = pa.array([rule.name for _, rule in globs], pa.string())
    verdicts = pa.array([rule.verdict for _, rule in globs], pa.string())

    def part(group: int) -> F.Column:
        return F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    columns = pages.columns
    split = pages.toDF(*[f"c{i}" for i in range(len(columns))])
    url_col = f"c{columns.index(url_col)}"
    split = split.select("*", F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), part(2).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = automaton.first_match(pc.binary_join_element_wise(batch["host"], batch["path"], ""))
            pick = pa.array(found, mask=found < 0)
            added = [names.take(pick), pc.fill_null(verdicts.take(pick), otherwise)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "rule", "verdict"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in split.dtypes)
    return split.mapInArrow(judge, f"{kinds}, rule string, verdict string").toDF(*columns, "host", "path", "rule", "verdict")
