"""Queries over the ``ticks`` and ``heartbeats`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexmill.operators import ticks
from hexmill.runtime import new_scratch_path
from hexmill.sources.store import Store
from hexmill.sources.tables import read_table, table_pattern
from hexmill.streaming import ticks as jobs


def ticker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticker channel to an append-only sink and return the typed records."""
    output = new_scratch_path(spark, "ticker")
    jobs.copy_ticker(spark, table_pattern(data_dir, "ticks"), output)
    return spark.read.parquet(output)


def heartbeat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the heartbeat channel to an append-only sink and return the typed records."""
    output = new_scratch_path(spark, "heartbeats")
    jobs.copy_heartbeats(spark, table_pattern(data_dir, "heartbeats"), output)
    return spark.read.parquet(output)


def sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming mean prices over two-minute windows sliding by a minute, earliest first."""
    output = new_scratch_path(spark, "averages")
    jobs.sliding_averages(spark, table_pattern(data_dir, "ticks"), output)
    return (
        Store(spark, output)
        .read("averages")
        .drop("n")
        .orderBy("window_start", "product_id")
    )


def buy_heartbeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buys to heartbeats with a stream-stream join on trade ID."""
    output = new_scratch_path(spark, "pairs")
    source_patterns = (
        table_pattern(data_dir, name) for name in ("ticks", "heartbeats")
    )
    jobs.pair_buys(spark, *source_patterns, output)
    return spark.read.parquet(output)


def backfilled_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window means of price, size, bid and ask over historical ticks."""
    measures = ("price", "last_size", "best_bid", "best_ask")
    return ticks.sliding_means(read_table(spark, data_dir, "ticks"), measures=measures)


def lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each product's ticks lag behind the latest event time already received."""
    return ticks.lateness(read_table(spark, data_dir, "ticks"))


def missed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ticker channel's trade ID sequence."""
    tables = (read_table(spark, data_dir, name) for name in ("ticks", "heartbeats"))
    return ticks.missed_trades(*tables)


def repaired_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid heartbeat timestamps with the timestamp of the referenced trade."""
    tables = (read_table(spark, data_dir, name) for name in ("ticks", "heartbeats"))
    return ticks.repair_heartbeat_times(*tables)


def trade_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI, median and maximum gain and loss of trade prices per product and minute."""
    return ticks.trade_indicators(read_table(spark, data_dir, "ticks")).drop(
        "horizon_s"
    )
