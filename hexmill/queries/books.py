"""Queries over the ``order_books`` and ``book_messages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import MINUTE
from hexmill.operators import books, quotes
from hexmill.plans import books as jobs
from hexmill.plans.overviews import loaded_rows
from hexmill.runtime import new_scratch_path
from hexmill.sources.tables import read_table, table_path, table_pattern
from hexmill.streaming.books import publish


def encoded_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the subscribed updates as single-encoded topic messages keyed by symbol."""
    return books.encode(read_table(spark, data_dir, "order_books"))


def published_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming publisher and return each published message with its symbol."""
    topic_path = new_scratch_path(spark, "topic")
    state_path = new_scratch_path(spark, "publisher")
    publish(spark, table_pattern(data_dir, "order_books"), topic_path, state_path)
    symbol = F.get_json_object(F.get_json_object("value", "$"), "$.symbol")
    return spark.read.parquet(topic_path).select(
        F.col("msg_offset").alias("book_seq"), symbol.alias("symbol"), "value"
    )


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return both decoded and rejected messages."""
    records_path = table_path(data_dir, "book_messages")
    store = jobs.load_messages(spark, records_path, new_scratch_path(spark, "messages"))
    return loaded_rows(store, "messages", "rejected_messages")


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unpriced and late topic records per arrival hour."""
    return books.audit_records(read_table(spark, data_dir, "book_messages"))


def message_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one representative price per message."""
    return books.extract_prices(read_table(spark, data_dir, "book_messages"))


def _minute_indicators(
    spark: SparkSession, data_dir: str, *indicators: str
) -> DataFrame:
    indicators_df = books.compute_indicators(
        read_table(spark, data_dir, "book_messages"), [MINUTE]
    )
    return indicators_df.select("symbol", "window_start", "window_end", *indicators)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) per symbol and minute."""
    return _minute_indicators(spark, data_dir, "rsi")


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per symbol and minute."""
    return _minute_indicators(spark, data_dir, "median_price")


def max_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum gain and loss per symbol and minute with at least two prices."""
    return _minute_indicators(spark, data_dir, "max_gain", "max_loss").filter(
        F.col("max_gain").isNotNull()
    )


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indicator table for all four window lengths from the topic's history."""
    records_path = table_path(data_dir, "book_messages")
    store = jobs.rebuild_indicators(
        spark, records_path, new_scratch_path(spark, "indicators")
    )
    return store.read("indicators")


def best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order book's best bid, best ask and mid price after each update."""
    return quotes.best_quotes(read_table(spark, data_dir, "order_books"))
