"""Queries that run the corpus operators on Parquet tables, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.llm import byte_bpe
from hexmill.llm.corpus import read_table
from hexmill.llm.decontamination import summarize_contamination
from hexmill.llm.licenses import scan_licenses
from hexmill.llm.line_dedup import dedup_lines
from hexmill.llm.near_dedup import find_near_duplicates
from hexmill.llm.neighbours import NeighbourIndex
from hexmill.llm.suffix_dedup import remove_repeated_substrings
from hexmill.llm.token_counts import count_tokens
from hexmill.llm.token_store import write_tokens
from hexmill.llm.toxicity import score_toxicity
from hexmill.llm.vocabularies import resolve_tokenizer_path
from hexmill.runtime import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 1


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out by id hash for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    return summarize_contamination(documents, read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(documents, read_training_labels(spark, data_dir))
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.round_trip(documents, resolve_tokenizer_path(BYTE_BPE_FILE)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbours.orderBy("query_id", "rank")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2048-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_BPE_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    store = write_tokens(
        documents,
        new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(WORD_BPE_FILE),
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("packed").alias("ids_crc32")
    return store.packed_documents().select("doc_id", "start", "n_tokens", checksum)
