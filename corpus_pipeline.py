"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns the packed pieces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.decontaminate import find_test_items
from clickpulse.llm.language_id import UNKNOWN, identify_languages, train_language_id
from clickpulse.llm.ngram_join import ngram_join
from clickpulse.llm.packing import pack_documents
from clickpulse.llm.secret_scan import redact_secrets
from clickpulse.llm.storage import stored
from clickpulse.llm.tokens import tokenizer_file


# A text for which the network gives no language this probability is in none of them.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with; a missing label is filled in.

    Rejected are texts without letters and those that the network, trained on
    the labelled documents, can't place: its best language stays below
    LEAST_LANGUAGE_SCORE. A label that differs from its choice is no reason.
    """
    judged = identify_languages(docs, train_language_id(docs))
    judged = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with a key for each id and text, since ids may be null or repeat."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, a null one coming last.

    Rows with the same id are documents of their own unless their texts are equal too.
    """
    keyed = _keyed(docs)
    ids = keyed.select("_key", "doc_id").distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key")
    first = ngram_join(keyed, "_key").join(ids, "_key").groupBy("class_id").agg(F.min(rank)["_key"].alias("_key"))
    return keyed.dropDuplicates(["_key"]).join(first, "_key", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; each row is judged by its own text, whatever its id."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    keyed = _keyed(docs)
    found = find_test_items(keyed, items, id_col="_key").select("_key").distinct()
    return keyed.join(found, "_key", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder for each credential that looks live."""
    clean = redact_secrets(docs, repo_col="doc_id", owner_col="source")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, placed in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), end_id=0, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in sf_dir, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
