"""Batch jobs over historical order book and trade data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import utc_date
from hexmill.operators import books
from hexmill.operators.indicators import HORIZONS
from hexmill.sources import schemas
from hexmill.sources.store import Commit, Store


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(path)


def load_messages(spark: SparkSession, records: str, output: str) -> Store:
    """Decode stored topic records into ``messages``; invalid ones go to ``rejected_messages``."""
    table_columns = {
        "messages": books.MESSAGE_COLUMNS,
        "rejected_messages": books.REJECT_COLUMNS,
    }
    target_table = F.when(F.col("is_valid"), "messages").otherwise("rejected_messages")
    store = Store(spark, output)
    with store.commit() as commit:
        for table in table_columns:
            commit.clear(table)
        commit.split(
            books.decode(_read_records(spark, records)), target_table, table_columns
        )
    return store


def upsert_indicators(commit: Commit, indicators: DataFrame) -> None:
    """Upsert windows into ``indicators``, partitioned by window start date."""
    day = utc_date(F.col("window_start"))
    commit.upsert(
        "indicators", indicators, ["horizon_s", "symbol", "window_start"], day
    )


def rebuild_indicators(
    spark: SparkSession, records: str, output: str, horizons: Sequence[int] = HORIZONS
) -> Store:
    """Compute ``indicators`` from stored topic records, replacing only the windows they cover."""
    indicators = books.compute_indicators(_read_records(spark, records), horizons)
    # The history spans many days. Rebalance by day, or every task would write a file per day.
    by_day = indicators.withColumn("day", utc_date(F.col("window_start"))).hint(
        "rebalance", "day"
    )
    store = Store(spark, output)
    with store.commit() as commit:
        upsert_indicators(commit, by_day.drop("day"))
        commit.compact("indicators")
    return store


def read_order_book(store: Store) -> DataFrame:
    """Read current levels from the level stream's output: symbol, side, price, size, updated_at."""
    return books.get_current_levels(books.fold_ledger(store.read("ledger")))


def export_book(spark: SparkSession, levels: str, output: str) -> None:
    """Write the current order books from the level stream's output to a new Parquet directory."""
    read_order_book(Store(spark, levels)).write.parquet(output)
