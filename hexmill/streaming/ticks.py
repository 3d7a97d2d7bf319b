"""Streaming jobs for an exchange's ticker and heartbeat channels.

A channel is read from typed Parquet, JSON or CSV files. With the file format 'feed', it is instead
filtered by name from the exchange's raw multiplexed feed: a topic, or a directory of JSON Lines
files.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import utc_date
from hexmill.operators import ticks as operators
from hexmill.operators.ticks import HEARTBEAT_COLUMNS, TICKER_COLUMNS
from hexmill.runtime import cached, run_concurrently
from hexmill.sources import schemas
from hexmill.sources.filesystem import FileSystem
from hexmill.sources.store import Commit
from hexmill.sources.streams import feed_stream, record_stream, text_stream
from hexmill.streaming.runner import (
    TriggerConfig,
    RunReport,
    append_stream,
    run_transactional_stream,
    get_or_init_setting,
)

FEED_TABLE = "feed"

# If its output has this directory, split_channels writes each batch there for downstream queries.
_DECODED_DIR = "decoded"
_RECENT_BATCH_COUNT = 100


def _read_channel_stream(
    name: str,
    schema: str,
    spark: SparkSession,
    path: str,
    file_format: str,
    pace: TriggerConfig,
) -> DataFrame:
    if file_format == FEED_TABLE:
        return operators.channel_messages(
            feed_stream(spark, path, pace.files_per_batch), name
        )
    return record_stream(spark, path, schema, file_format, pace.files_per_batch)


_read_tick_stream = partial(_read_channel_stream, "ticker", schemas.TICKS)
_read_heartbeat_stream = partial(_read_channel_stream, "heartbeat", schemas.HEARTBEATS)


def copy_ticker(
    spark: SparkSession,
    ticks: str,
    output: str,
    console: bool = False,
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Append every ticker message, typed and unchanged, to a directory or the console."""
    ticks_df = _read_tick_stream(spark, ticks, file_format, pace).select(
        *TICKER_COLUMNS
    )
    return append_stream(ticks_df, output, pace, console)


def copy_heartbeats(
    spark: SparkSession,
    heartbeats: str,
    output: str,
    console: bool = False,
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Append every heartbeat, typed and unchanged, to a directory or the console."""
    heartbeats_df = _read_heartbeat_stream(spark, heartbeats, file_format, pace).select(
        *HEARTBEAT_COLUMNS
    )
    return append_stream(heartbeats_df, output, pace, console)


def split_channels(
    spark: SparkSession,
    feed: str,
    output: str,
    channel_field: str = "channel",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Split a feed of JSON lines into the typed tables ``ticker`` and ``heartbeat``.

    Malformed messages and messages from other channels are written to ``set_aside``.
    """
    columns_by_table = {
        "ticker": TICKER_COLUMNS,
        "heartbeat": HEARTBEAT_COLUMNS,
        "set_aside": ("value",),
    }
    has_downstream = FileSystem(spark, output).exists(f"{output}/{_DECODED_DIR}")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_id = commit.progress["batch"] + 1 if commit.progress else 0
        shared_dir = f"{_DECODED_DIR}/{batch_id:010d}" if has_downstream else None
        commit.split(
            batch_df,
            F.coalesce("channel", F.lit("set_aside")),
            columns_by_table,
            shared_as=shared_dir,
        )
        if has_downstream and batch_id == 0 and not commit.folders("ticker"):
            # A downstream query with no input files publishes nothing, not even an empty result.
            commit.read("ticker").write.parquet(
                f"{commit.path}/{shared_dir}/table=ticker", "append"
            )

    messages_df = operators.decode_feed(
        text_stream(spark, feed, pace.files_per_batch), channel_field
    )
    return run_transactional_stream(messages_df, process_batch, output, pace)


def sliding_averages(
    spark: SparkSession,
    ticks: str,
    output: str,
    size: str = "2 minutes",
    slide: str = "1 minute",
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
    console: bool = False,
) -> RunReport:
    """Overwrite ``averages`` after each batch with the mean price per product and sliding window.

    There is no watermark, so state grows with the number of windows. For long-running jobs, see
    :func:`watermarked_averages`. With ``console``, the complete table is also printed.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        # Sorting evaluates its input twice, so cache it to avoid updating streaming state twice.
        with cached(batch_df):
            commit.replace(averages=batch_df.orderBy("window_start", "product_id"))

    averages_df = operators.sliding_means(
        _read_tick_stream(spark, ticks, file_format, pace), size, slide
    )
    return run_transactional_stream(
        averages_df,
        process_batch,
        output,
        pace,
        "complete",
        "averages" if console else None,
    )


def watermarked_averages(
    spark: SparkSession,
    ticks: str,
    output: str,
    size: str = "10 seconds",
    slide: str = "5 seconds",
    allowance: str = "30 seconds",
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
    console: bool = False,
) -> RunReport:
    """Maintain ``averages``, accepting late ticks within the watermark delay ``allowance``.

    Each batch upserts only the windows it changed. Expired windows are evicted from state, and the
    report counts the dropped late rows. With ``console``, the changes are also printed.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        day = utc_date(F.col("window_start"))
        commit.upsert("averages", batch_df, ["window_start", "product_id"], day)

    ticks_df = _read_tick_stream(spark, ticks, file_format, pace)
    averages_df = operators.sliding_means(ticks_df, size, slide, allowance=allowance)
    return run_transactional_stream(
        averages_df,
        process_batch,
        output,
        pace,
        "update",
        "averages" if console else None,
    )


def _default_salt_buckets(spark: SparkSession) -> int:
    """Return the default number of salt buckets.

    Salting spreads a hot key across tasks but replicates each buffered buy once per bucket. The
    square root balances parallelism against replication.
    """
    return max(math.isqrt(spark.sparkContext.defaultParallelism // 2), 1)


def pair_buys(
    spark: SparkSession,
    ticks: str,
    heartbeats: str,
    output: str,
    within_seconds: int | None = None,
    lanes: int | None = None,
    console: bool = False,
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Join buys to heartbeats on trade ID and append each match as it is found.

    Without ``within_seconds``, either side may arrive arbitrarily late, and state grows with the
    distinct rows of each batch. With it, state is bounded and the heartbeats for each ID are salted
    across ``lanes`` buckets. A restart reuses the stored bucket count and requires the same
    ``within_seconds``.
    """
    requested_settings = [lanes or _default_salt_buckets(spark), within_seconds]
    lanes, stored_within_seconds = get_or_init_setting(
        spark, output, "pairing", requested_settings
    )
    if within_seconds != stored_within_seconds:
        raise ValueError(
            f"The stream in {output} was started with within_seconds={stored_within_seconds}"
        )
    pairs_df = operators.pair_with_heartbeats(
        _read_tick_stream(spark, ticks, file_format, pace),
        _read_heartbeat_stream(spark, heartbeats, file_format, pace),
        within_seconds=within_seconds,
        lanes=lanes,
    )
    return append_stream(pairs_df, output, pace, console)


def confirm_buys(
    spark: SparkSession,
    ticks: str,
    heartbeats: str,
    output: str,
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Maintain ``confirmed_buys``: one row per buy referenced by a heartbeat for the same product.

    The table is partitioned by the date on which the job first saw each trade.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        day = utc_date(F.col("noticed_at"))
        commit.upsert("confirmed_buys", batch_df, ["product_id", "trade_id"], day)

    confirmed_df = operators.confirmed_trades(
        _read_tick_stream(spark, ticks, file_format, pace),
        _read_heartbeat_stream(spark, heartbeats, file_format, pace),
    )
    return run_transactional_stream(
        confirmed_df, process_batch, output, pace, mode="update"
    )


def _derive_downstream_rate_limit(fs: FileSystem, decoded_dir: str) -> TriggerConfig:
    """Cap files per batch at the largest per-channel file count among recent upstream batches."""
    file_counts = (
        len(fs.names(f"{decoded_dir}/{batch_dir}/table={channel}"))
        for batch_dir in fs.names(decoded_dir)[-_RECENT_BATCH_COUNT:]
        for channel in operators.CHANNEL_SCHEMAS
    )
    return TriggerConfig(files_per_batch=max(file_counts, default=None))


def _merge_run_reports(first: RunReport, second: RunReport) -> RunReport:
    return replace(
        second if second.batches else first,
        batches=first.batches + second.batches,
        input_rows=first.input_rows + second.input_rows,
        dropped_late=first.dropped_late + second.dropped_late,
    )


def analyse_feed(
    spark: SparkSession,
    feed: str,
    output: str,
    console: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> dict[str, RunReport]:
    """Compute sliding averages, watermarked averages and buy-heartbeat pairs from the raw feed.

    Each analysis is an independently checkpointed query with its own directory under ``output``:
    ``sliding``, ``watermarked``, ``pairs``, and ``channels`` for the typed and rejected messages.
    With ``console``, results are also printed.

    The sliding averages and the pairs consume the decoded output of ``channels``. In a timed run
    they run concurrently with it, and every run ends by draining their backlog. The watermarked
    averages read the raw feed, because which rows are late depends on the feed's batch boundaries.
    """
    output_dir = output.rstrip("/")
    fs = FileSystem(spark, output)
    decoded_dir = f"{output_dir}/channels/{_DECODED_DIR}"
    if fs.last_match(output_dir, "*/_checkpoint") is None and not fs.exists(
        decoded_dir
    ):
        fs.publish_text(f"{decoded_dir}/_followed", "")
    if fs.exists(decoded_dir):
        ticks_path = f"{decoded_dir}/*/table=ticker"
        heartbeats_path = f"{decoded_dir}/*/table=heartbeat"
        file_format = "parquet"
    else:
        # Queries checkpointed against the raw feed must resume from the same source.
        ticks_path = feed
        heartbeats_path = feed
        file_format = FEED_TABLE

    feed_jobs = {
        "channels": partial(split_channels, spark, feed),
        "watermarked": partial(
            watermarked_averages, spark, feed, file_format=FEED_TABLE, console=console
        ),
    }
    downstream_jobs = {
        "sliding": partial(
            sliding_averages,
            spark,
            ticks_path,
            file_format=file_format,
            console=console,
        ),
        "pairs": partial(
            pair_buys, spark, ticks_path, heartbeats_path, file_format=file_format
        ),
    }
    if console:
        downstream_jobs["printed_pairs"] = partial(
            downstream_jobs["pairs"], console=True
        )
    jobs = feed_jobs | downstream_jobs

    def run_jobs_concurrently(
        triggers: dict[str, TriggerConfig],
    ) -> dict[str, RunReport]:
        tasks = (
            partial(jobs[name], f"{output_dir}/{name}", pace=triggers[name])
            for name in triggers
        )
        return dict(zip(triggers, run_concurrently(spark, *tasks)))

    if file_format == FEED_TABLE:
        return run_jobs_concurrently(dict.fromkeys(jobs, pace))
    triggers = dict.fromkeys(feed_jobs, pace)
    if pace.run_seconds is not None:
        triggers |= dict.fromkeys(downstream_jobs, replace(pace, files_per_batch=None))
    reports = run_jobs_concurrently(triggers)
    backlog_reports = run_jobs_concurrently(
        dict.fromkeys(downstream_jobs, _derive_downstream_rate_limit(fs, decoded_dir))
    )
    return reports | {
        name: _merge_run_reports(reports.get(name, RunReport()), backlog_reports[name])
        for name in backlog_reports
    }
