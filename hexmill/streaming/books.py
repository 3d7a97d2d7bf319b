"""Streaming jobs that publish order-book updates to a topic and consume them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import DAY, HOUR, time_bucket_index, utc_date
from hexmill.operators import books
from hexmill.operators.common import skew_join
from hexmill.operators.indicators import HORIZONS, frame_seconds
from hexmill.plans.books import upsert_indicators
from hexmill.runtime import cached
from hexmill.sources import schemas
from hexmill.sources.store import Commit
from hexmill.sources.streams import record_stream, topic_stream, topic_writer
from hexmill.streaming.runner import (
    TriggerConfig,
    RunReport,
    run_transactional_stream,
    get_or_init_setting,
    run,
)


def publish(
    spark: SparkSession,
    updates: str,
    topic: str,
    state: str,
    symbols: Sequence[str] = books.SUBSCRIBED_SYMBOLS,
    keyed: bool = False,
    encode_twice: bool = True,
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Publish the order-book updates of the subscribed symbols to a topic.

    By default, messages are unkeyed and double-encoded for compatibility with legacy consumers.
    The job's checkpoint is stored in the ``state`` directory.
    """
    updates_df = record_stream(
        spark, updates, schemas.ORDER_BOOKS, file_format, pace.files_per_batch
    )
    messages_df = books.encode(updates_df, symbols, encode_twice)
    writer = topic_writer(
        messages_df.withColumnRenamed("book_seq", "msg_offset"), topic, keyed
    )
    return run(spark, writer, state, pace)


def _day_partition_name(frame: int, frame_length: int) -> str:
    return f"day-{frame * frame_length // DAY}"


def _stored_frames(commit: Commit, frames: list[int], frame_length: int) -> DataFrame:
    """Read the prices for the given frames from both per-frame and compacted daily partitions."""
    partitions = [
        *map(str, frames),
        *(_day_partition_name(frame, frame_length) for frame in frames),
    ]
    return commit.read("prices", partitions).filter(F.col("frame").isin(frames))


def _compact_frames_by_day(
    commit: Commit, active_frames: list[int], frame_length: int
) -> None:
    """Compact inactive days' frame partitions into daily ones to limit the directory count."""
    active_days = {_day_partition_name(frame, frame_length) for frame in active_frames}
    frame_partitions = (
        name for name in commit.partitions("prices") if not name.startswith("day")
    )
    if inactive_partitions := [
        name
        for name in frame_partitions
        if _day_partition_name(int(name), frame_length) not in active_days
    ]:
        day = F.concat(
            F.lit("day-"), time_bucket_index(F.col("timestamp"), DAY).cast("string")
        )
        commit.append("prices", commit.read("prices", inactive_partitions), day)
        commit.clear("prices", inactive_partitions)


def indicators(
    spark: SparkSession,
    topic: str,
    output: str,
    horizons: Sequence[int] = HORIZONS,
    pace: TriggerConfig = TriggerConfig(),
    console: bool = False,
) -> RunReport:
    """Maintain the ``indicators`` table (RSI, median price, largest gain and loss) from a topic.

    Decoded messages are written to ``messages`` and invalid ones to ``rejected_messages``. The
    indicators need all of a window's prices in order, so ``prices`` is partitioned by frame (the
    least common multiple of the horizons) and each batch rereads only the affected frames. Results
    are exact regardless of how late a message arrives, and no prices are held in streaming state.
    Every horizon must evenly divide an hour. With ``console``, recomputed windows are also printed.
    """
    frame_length = frame_seconds(horizons)
    if HOUR % frame_length:
        raise ValueError(f"Every horizon must divide an hour, got {list(horizons)}")
    if (
        stored_frame_length := get_or_init_setting(spark, output, "frame", frame_length)
    ) != frame_length:
        raise ValueError(
            f"The stream in {output} was started with frames of {stored_frame_length} seconds"
        )
    frame = time_bucket_index(F.col("timestamp"), frame_length).alias("frame")
    columns_by_table = {
        "messages": (*books.MESSAGE_COLUMNS, "price"),
        "rejected_messages": books.REJECT_COLUMNS,
    }
    target_table = F.when(F.col("is_valid"), "messages").otherwise("rejected_messages")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        base_snapshot = commit.copy()
        commit.split(
            batch_df, target_table, columns_by_table, utc_date(F.current_timestamp())
        )
        new_prices_df = books.filter_priced_messages(
            commit.since(base_snapshot).read("messages")
        ).select("*", frame)
        commit.append("prices", new_prices_df, F.col("frame"))
        frames = [
            int(name) for name in commit.since(base_snapshot).partitions("prices")
        ]

        stored_prices_df = _stored_frames(commit, frames, frame_length)
        affected_keys_df = new_prices_df.select("frame", "symbol").distinct()
        affected_prices_df = skew_join(
            stored_prices_df, affected_keys_df, ["frame", "symbol"], "left_semi"
        )
        upsert_indicators(
            commit,
            books.compute_stored_price_indicators(
                affected_prices_df, horizons, stored_prices_df.count()
            ),
        )
        if frames:
            _compact_frames_by_day(commit, frames, frame_length)

    decoded_df = books.with_price(
        books.decode(topic_stream(spark, topic, pace.files_per_batch))
    )
    return run_transactional_stream(
        decoded_df,
        process_batch,
        output,
        pace,
        printed="indicators" if console else None,
    )


def approximate_medians(
    spark: SparkSession,
    topic: str,
    output: str,
    seconds: int = 600,
    allowance: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Maintain the ``medians`` table from a topic: approximate median price per symbol and window.

    Each window's state is a single bounded-size sketch. ``allowance`` sets a watermark delay such
    as '1 day': older windows are evicted from state and late messages for them are dropped.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        day = utc_date(F.col("window_start"))
        commit.upsert("medians", batch_df, ["symbol", "window_start"], day)

    prices_df = books.extract_prices(topic_stream(spark, topic, pace.files_per_batch))
    if allowance is not None:
        prices_df = prices_df.withWatermark("timestamp", allowance)
    medians_df = books.approximate_medians(prices_df, seconds)
    return run_transactional_stream(
        medians_df, process_batch, output, pace, mode="update"
    )


def current_levels(
    spark: SparkSession, topic: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunReport:
    """Maintain each symbol's current order book from a topic.

    Each batch appends only its level updates, deletions and resets to ``ledger``. Entries are
    timestamped, so a late message never overwrites newer data. Compaction removes superseded
    entries. Read the book with ``plans.books.read_order_book``. Invalid messages are written to
    ``rejected_messages``.
    """
    is_valid = F.col("is_valid")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter(~is_valid).select(*books.REJECT_COLUMNS)
            commit.append("rejected_messages", rejected_df)
            commit.append(
                "ledger",
                books.fold_ledger(
                    books.build_ledger_entries(batch_df.filter(is_valid))
                ),
            )
        commit.compact("ledger", books.fold_ledger)

    decoded_df = books.decode(topic_stream(spark, topic, pace.files_per_batch))
    value_if_invalid = F.when(~is_valid, F.col("value"))
    return run_transactional_stream(
        decoded_df.withColumn("value", value_if_invalid), process_batch, output, pace
    )
