"""Language identification by a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's UTF-8
bytes; the strongest response of each filter in a window feeds a softmax.
The network is trained in numpy on a bounded sample of labelled texts. A
text is judged by all of its windows: the mean of their probabilities.

A null text or one without letters is ``und``, with score 0. Labels that are
null are not learned.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 16
# The sample that the network is trained on: texts of each language, and windows of each text.
TRAIN_TEXTS, TRAIN_WINDOWS = 700, 4
EPOCHS, BATCH, RATE = 8, 64, 0.01
UNKNOWN = "und"
# Windows that are judged at once, of one text or of many.
WINDOWS_AT_ONCE = 4096
_SCHEMA = "lang string, window binary"


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def windows(text: str) -> np.ndarray:
    """The whole text's bytes in rows of WINDOW; the last one is filled up with spaces."""
    octets = np.frombuffer(text.lower().encode(), np.uint8)
    out = np.full(-(-len(octets) // WINDOW) * WINDOW, ord(" "), np.uint8)
    out[: len(octets)] = octets
    return out.reshape(-1, WINDOW)


class ByteNetwork:
    """Multi-width convolution, maximum over the window, softmax."""

    def __init__(self, labels: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels = labels
        # A filter's weights for each byte value, by position in the filter.
        self.filters = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(labels))).astype(np.float32)

    def _responses(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        n = WINDOW - len(table) + 1
        total = table[0][rows[:, :n]]
        for k in range(1, len(table)):
            total += table[k][rows[:, k : n + k]]
        return total

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(rows), 64):
            part = rows[i : i + 64]
            pooled = [np.tanh(self._responses(part, table).max(axis=1)) for table in self.filters]
            out.append(self._softmax(np.concatenate([*pooled, np.ones((len(part), 1), np.float32)], axis=1)))
        return np.concatenate(out)

    def train(self, rows: np.ndarray, target: np.ndarray, seed: int = 2) -> None:
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out]
        mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for i in range(0, len(order), BATCH):
                part, want = rows[order[i : i + BATCH]], target[order[i : i + BATCH]]
                best, pooled = [], []
                for table in self.filters:
                    responses = self._responses(part, table)
                    best.append(responses.argmax(axis=1))
                    pooled.append(np.tanh(np.take_along_axis(responses, best[-1][:, None], 1)[:, 0]))
                features = np.concatenate([*pooled, np.ones((len(part), 1), np.float32)], axis=1)
                error = self._softmax(features)
                error[np.arange(len(part)), want] -= 1
                error /= len(part)
                back = (error @ self.out.T)[:, :-1] * (1 - features[:, :-1] ** 2)
                slopes = []
                for k, (table, at) in enumerate(zip(self.filters, best)):
                    slope, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(table)):
                        np.add.at(slope[j], (part[np.arange(len(part))[:, None], at + j], np.arange(FILTERS)), own)
                    slopes.append(slope)
                slopes.append(features.T @ error)
                step += 1
                for w, g, m, v in zip(weights, slopes, mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """(language, score) of each text; the windows of many texts go through the network together."""
        held: list[np.ndarray | None] = []
        count = 0
        for text in texts:
            held.append(windows(text) if has_letter(text) else None)
            count += 1 if held[-1] is None else len(held[-1])
            if count >= WINDOWS_AT_ONCE:
                yield from self._judge(held)
                held, count = [], 0
        yield from self._judge(held)

    def _judge(self, held: list[np.ndarray | None]) -> Iterator[tuple[str, float]]:
        known = [rows for rows in held if rows is not None]
        if known:
            ends = np.cumsum([0, *map(len, known)])
            chance = np.add.reduceat(self.probabilities(np.concatenate(known)), ends[:-1], axis=0) / np.diff(ends)[:, None]
            found = iter(zip(chance.argmax(axis=1), chance.max(axis=1)))
        for rows in held:
            if rows is None:
                yield UNKNOWN, 0.0
            else:
                best, score = next(found)
                yield self.labels[best], min(1.0, float(score))


def train_language_id(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Fit the network to a bounded sample, as many texts of each language as there are, up to TRAIN_TEXTS.

    Copies of a text count once: they neither fill the sample nor thin out the language's other texts.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    texts = known.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAIN_TEXTS / n))]) if sizes else None
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) if sizes else known

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                if has_letter(text):
                    rows = windows(text)
                    for i in np.unique(np.linspace(0, len(rows) - 1, TRAIN_WINDOWS).astype(int)):
                        found.append((lang, rows[i].tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.string(), pa.binary()))], ["lang", "window"])

    rows = sorted(tuple(r) for r in sample.mapInArrow(pick, _SCHEMA).distinct().collect())
    labels = sorted({lang for lang, _ in rows})
    network = ByteNetwork(labels or [UNKNOWN])
    if rows:
        network.train(np.frombuffer(b"".join(bytes(w) for _, w in rows), np.uint8).reshape(-1, WINDOW), np.array([labels.index(lang) for lang, _ in rows]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """docs with lang_pred and score, which replace columns of these names."""
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    place = columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(network.predict(text.as_py() for text in batch[place]))
            added = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    kinds = ", ".join(f"c{i} {kind}" for i, (_, kind) in enumerate(docs.dtypes))
    plain = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    return plain.mapInArrow(predict, f"{kinds}, lang_pred string, score double").toDF(*columns, "lang_pred", "score")


def held_out(id_col: str) -> Column:
    """A quarter of all ids, chosen by their checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
