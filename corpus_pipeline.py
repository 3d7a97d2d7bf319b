"""Convert raw documents to token ids for training in five stages.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
Each result is materialized as Parquet under ``spark.checkpoint.dir`` and read by the next stage.

Documents with null or blank text pass every filter. Rows with a null id are processed normally
but sort last. Rows with the same id and text always get the same result. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.llm import byte_bpe
from hexmill.llm.corpus import read_table
from hexmill.llm.decontamination import drop_contaminated
from hexmill.llm.line_dedup import drop_duplicate_lines
from hexmill.llm.near_dedup import drop_near_duplicates
from hexmill.llm.queries import BYTE_BPE_FILE, read_training_labels
from hexmill.llm.toxicity import drop_toxic
from hexmill.llm.vocabularies import resolve_tokenizer_path
from hexmill.runtime import materialize, start_session, temporary_scratch

EXCERPT_NGRAM_SIZE = 13


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``docs`` and ``labels``."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their lines."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item or an excerpt, which line dedup can leave."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, excerpt_words=EXCERPT_NGRAM_SIZE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning doc_id, token_ids, n_tokens and decoded_sha256."""
    return byte_bpe.round_trip(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    with start_session("hexmill corpus pipeline") as spark, temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
