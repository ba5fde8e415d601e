"""Credentials in text, told apart by how many owners have them.

Three patterns find credentials wherever they stand: assignments to names
like ``password``, access key ids and long hexadecimal strings. A fourth
finds any long string of mixed letters and digits, which counts only if it
belongs to one owner. All values are hashed and grouped over the corpus: a
value that many owners have is a copied example, one of few owners looks
live.

Spans count code points, with the end excluded. A null text has none. Null
repositories and owners aren't counted. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

# Kind: pattern, the group that holds the value, and the value's least length.
# The hexadecimal pattern names its length itself, which saves it from listing every short run.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "owned": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24),
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
# A value that more owners than this have is taken for a copied example.
LIVE_OWNERS = 2
PLACEHOLDER = "[SECRET]"

_SPAN = "struct<start: long, kind: int, end: long, value: long>"


def _spans(text: Column, kind: str) -> Column:
    """The pattern's matches in order: what lies between them gives their positions."""
    pattern, group, least = PATTERNS[kind]
    regex = F.lit(pattern)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), F.xxhash64(piece["value"]).alias("value"))
        good = F.length(piece["value"]) >= least
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, empty, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _judged(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str) -> tuple[DataFrame, DataFrame]:
    """(a row for each document: row, id, base spans), (a row for each with spans: row, spans with their verdict)."""
    text = F.col(text_col)
    scanned = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
        F.col(repo_col).cast("string").alias("repo"), F.col(owner_col).cast("string").alias("owner"),
        F.concat(*[_spans(text, kind) for kind in KINDS]).alias("spans"),
    )
    scanned = stored(scanned, "secrets")
    values = scanned.select("row", "repo", "owner", F.explode("spans").alias("span"))
    owners = (
        values.groupBy(F.col("span.value").alias("value"), "repo", "owner").agg(F.lit(1).alias("one"))
        .groupBy("value").agg(F.count_distinct("repo").alias("repos"), F.count_distinct("owner").alias("owners"))
    )
    known = values.select("row", "span", F.col("span.value").alias("value")).join(owners, "value")
    known = known.where((F.col("span.kind") < len(BASE_KINDS)) | (F.col("owners") <= 1))
    verdict = F.struct("span.start", "span.kind", "span.end", (F.col("owners") <= LIVE_OWNERS).alias("live"), "repos", "owners")
    return scanned, known.groupBy("row").agg(F.array_sort(F.collect_set(verdict)).alias("all_spans"))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "repo", owner_col: str = "owner"
) -> DataFrame:
    """One row per document: counts by kind, base_sha256, spans as text, and how many look live or copied."""
    scanned, judged = _judged(docs, id_col, text_col, repo_col, owner_col)
    base = F.array_sort(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS)))
    spans = F.coalesce("all_spans", F.array())
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return scanned.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(spans, lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )


def redact_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "repo", owner_col: str = "owner"
) -> DataFrame:
    """docs with a placeholder for every credential that looks live; copied examples stay."""
    _, judged = _judged(docs, id_col, text_col, repo_col, owner_col)
    live = judged.select("row", F.filter("all_spans", lambda s: s["live"]).alias("_live")).where(F.size("_live") > 0)
    text = F.col(text_col)
    piece = lambda start, end: F.substring(text, start.cast("int") + 1, (end - start).cast("int"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        out = F.concat(state["out"], piece(state["at"], span["start"]), F.lit(PLACEHOLDER))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(new, out).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("_live", begin, step, lambda s: F.concat(s["out"], piece(s["at"], F.length(text).cast("long"))))
    joined = docs.withColumn("_row", F.xxhash64(id_col, text_col)).join(live.withColumnRenamed("row", "_row"), "_row", "left")
    return joined.withColumn(text_col, F.when(F.col("_live").isNotNull(), clean).otherwise(text)).drop("_row", "_live")
