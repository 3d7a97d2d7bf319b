"""Shared helpers for building document keys and joining annotations back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.operators.common import repartition_small_input, skew_join
from hexmill.runtime import materialize_with_metrics
from hexmill.sources.tables import table_path

MAX_BROADCAST_ROWS_KEY = "spark.hexmill.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def document_key() -> Column:
    """Build the document join and sort key, ordered by id (nulls last) and then by text hash.

    Rows with the same id and text are treated as one document and get the same results. Rows that
    share only the id are distinct documents.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        document_id(),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ).alias("key")


def content_digest(text: Column) -> Column:
    """Compute a 128-bit hash to use in place of the text in equality comparisons."""
    return F.struct(
        F.xxhash64(text).alias("low"), F.xxhash64(F.lit(1), text).alias("high")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select doc_id and sanitized text, repartitioning small inputs for expensive per-row work."""
    return repartition_small_input(documents).select(document_id(), sanitized_text())


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select key and sanitized text, repartitioning small inputs for expensive per-row work."""
    return repartition_small_input(documents).select(document_key(), sanitized_text())


def materialize_lookup(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize a lookup table, adding a broadcast hint only if it is within the row limit.

    For rows containing arrays, ``weight`` gives the equivalent number of narrow rows.
    """
    lookup_df, metrics = materialize_with_metrics(
        df, size=F.count("*") if weight is None else F.sum(weight)
    )
    max_rows = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_KEY, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return F.broadcast(lookup_df) if (metrics["size"] or 0) <= max_rows else lookup_df


def join_annotations(
    documents: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join annotations to documents by key, nesting the document columns in the ``row`` struct."""
    keyed_df = documents.select(F.struct("*").alias("row"), document_key())
    return skew_join(keyed_df, annotations_df, ["key"], how)


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``rejected_df`` by key, preserving all document columns."""
    return join_annotations(
        documents, materialize_lookup(rejected_df.select("key")), "left_anti"
    ).select("row.*")
