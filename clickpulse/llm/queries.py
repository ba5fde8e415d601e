"""Each operator over its whole table: functions of a session and the folder that holds the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.cap_filters import near_duplicate_vectors
from clickpulse.llm.centroids import cluster_vectors
from clickpulse.llm.decontaminate import find_test_items
from clickpulse.llm.hash_ring import assign_shards
from clickpulse.llm.language_id import held_out, identify_languages, train_language_id
from clickpulse.llm.ngram_join import ngram_join
from clickpulse.llm.packing import pack_documents
from clickpulse.llm.paragraph_dedup import remove_repeated_passages
from clickpulse.llm.secret_scan import scan_secrets
from clickpulse.llm.source_audit import audit_sources
from clickpulse.llm.storage import shared_path
from clickpulse.llm.token_store import token_store_digests, write_token_store
from clickpulse.llm.tokens import tokenizer_file
from clickpulse.llm.url_rules import Rule, judge_urls

SHARDS = 40
SEQUENCE_TOKENS = 2048
STORE_END_ID, SEQUENCE_END_ID = 2, 0
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has, and the spans removed."""
    return remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """What a packed token store of all documents holds, as read back from it."""
    path = shared_path(spark, "tokens")
    write_token_store(_table(spark, folder, "documents"), path, tokenizer_file(), STORE_END_ID)
    return token_store_digests(spark, path)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; a document stands for a repository, its source for the owner."""
    return scan_secrets(_table(spark, folder, "documents"), repo_col="doc_id", owner_col="source")


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there; row counts differ by one at most."""
    octets = F.coalesce("text", F.lit("")).cast("binary")
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(octets) + 16).cast("long").alias("size"), F.crc32(octets).alias("text_crc32")
    )
    return assign_shards(sized, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more, and their components."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_END_ID, SEQUENCE_TOKENS)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a network that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    network = train_language_id(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), network).drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least 0.8 of a benchmark item's word 5-grams."""
    return find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate class and number of partners, at a word 5-gram similarity of 0.8."""
    return ngram_join(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster, its distance from the centroid, and how tight the clusters are."""
    found = cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3, size=64, scale=64)
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words most."""
    return audit_sources(_table(spark, folder, "documents"))
