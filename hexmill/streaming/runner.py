"""Time-bounded execution of streaming queries, and exactly-once sinks for their output."""

from __future__ import annotations

import json
import logging
import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hexmill import runtime
from hexmill.sources.filesystem import FileSystem
from hexmill.sources.store import Commit, Snapshot, Store

log = logging.getLogger(__name__)

# Spark retains progress for the last 100 batches, so polling at this interval misses none.
_POLL_SECONDS = 10.0
_STOP_GRACE_SECONDS = 60.0
_MAX_CONSOLE_ROWS = 20

# Serializes session config changes and console output across concurrent queries.
_RUNNER_LOCK = threading.Lock()

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file.
# A plain rename is equally atomic there.
_RENAME_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# With this state format, a join uses one RocksDB instance per partition instead of four. Existing
# queries keep the format recorded in their checkpoint.
_JOIN_STATE_FORMAT_CONF = {"spark.sql.streaming.join.stateFormatVersion": "3"}


@dataclass(frozen=True)
class TriggerConfig:
    """Run duration, trigger interval and batch size limit of a streaming job.

    By default, a job processes all available data and stops. With ``run_seconds``, which may be
    infinite, it runs for that long and triggers every ``interval_seconds``.
    """

    run_seconds: float | None = None
    interval_seconds: float = 30.0
    files_per_batch: int | None = None


@dataclass
class RunReport:
    """Metrics for a single run of a streaming job.

    ``dropped_late`` counts the rows, or pre-aggregated groups of rows, dropped by the watermark.
    ``state_rows`` is the number of rows in state after the last batch.
    """

    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0
    state_rows: int = 0
    last_batch: int = -1

    def catch_up(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if progress.batchId > self.last_batch and "addBatch" in progress.durationMs:
                state_operators = progress.stateOperators
                dropped_count = sum(
                    op.numRowsDroppedByWatermark for op in state_operators
                )
                if dropped_count:
                    log.warning(
                        "Batch %d dropped %d late rows", progress.batchId, dropped_count
                    )
                self.last_batch = progress.batchId
                self.batches += 1
                self.input_rows += progress.numInputRows
                self.dropped_late += dropped_count
                self.state_rows = sum(op.numRowsTotal for op in state_operators)


def _checkpoint(job_dir: str) -> str:
    return f"{job_dir.rstrip('/')}/_checkpoint"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``job_dir``.

    The query keeps its own copy of the config, so the session config is left unchanged.
    """
    defaults = {"spark.sql.shuffle.partitions": str(runtime.default_partitions(spark))}
    if not runtime.is_local(spark):
        defaults |= runtime.ROCKSDB_STATE
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    if (
        spark.conf.get(provider_key, defaults.get(provider_key))
        == runtime.ROCKSDB_STATE[provider_key]
    ):
        defaults |= _JOIN_STATE_FORMAT_CONF
    if FileSystem(spark, job_dir).is_local:
        defaults |= _RENAME_CHECKPOINT_CONF
    with _RUNNER_LOCK, runtime.defaults_applied(spark, defaults):
        return writer.option("checkpointLocation", _checkpoint(job_dir)).start()


def run(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, pace: TriggerConfig
) -> RunReport:
    """Run a streaming query, then stop it. Later runs resume from the checkpoint in ``job_dir``."""
    if pace.run_seconds is None:
        query = _start_query(spark, writer.trigger(availableNow=True), job_dir)
        deadline = math.inf
    else:
        interval = f"{round(pace.interval_seconds * 1000)} milliseconds"
        query = _start_query(spark, writer.trigger(processingTime=interval), job_dir)
        deadline = time.monotonic() + pace.run_seconds

    report = RunReport()
    try:
        while (remaining_seconds := deadline - time.monotonic()) > 0:
            if query.awaitTermination(max(min(remaining_seconds, _POLL_SECONDS), 0.01)):
                break
            report.catch_up(query)
        _await_current_batch(query)
    finally:
        query.stop()
    if (error := query.exception()) is not None:
        raise error
    report.catch_up(query)
    log.info("Stream at %s stopped: %s", job_dir, report)
    return report


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish, to avoid reprocessing it after a restart."""

    def get_progress_timestamp() -> str | None:
        return progress.timestamp if (progress := query.lastProgress) else None

    if query.isActive:
        initial_timestamp = get_progress_timestamp()
        deadline = time.monotonic() + _STOP_GRACE_SECONDS
        while query.status["isTriggerActive"] and time.monotonic() < deadline:
            if get_progress_timestamp() != initial_timestamp:
                return
            time.sleep(0.1)


def get_or_init_setting(
    spark: SparkSession, job_dir: str, name: str, initial_value: Any
) -> Any:
    """Return a state layout setting from ``job_dir``, saving ``initial_value`` on the first run."""
    fs = FileSystem(spark, job_dir)
    path = f"{_checkpoint(job_dir)}/{name}.json"
    if not fs.exists(path):
        fs.publish_text(path, json.dumps(initial_value))
    return json.loads(fs.read_text(path))


def append_stream(
    stream_df: DataFrame, output: str, pace: TriggerConfig, console: bool = False
) -> RunReport:
    """Append a stream to the Parquet directory ``output``, or print it to the console."""
    if console:
        writer = stream_df.writeStream.format("console").option("truncate", False)
    else:
        writer = stream_df.writeStream.format("parquet").option("path", output)
    return run(stream_df.sparkSession, writer, output, pace)


def _print_changes(
    base_snapshot: Snapshot, commit: Commit, table: str, batch_id: int
) -> None:
    changes_df = commit.since(base_snapshot).read(table)
    with _RUNNER_LOCK:
        print(
            f"Batch {batch_id}: {changes_df.count()} rows of {table} in {commit.path}"
        )
        changes_df.orderBy("window_start", *changes_df.columns).show(
            _MAX_CONSOLE_ROWS, truncate=False
        )


def run_transactional_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Commit], None],
    output: str,
    pace: TriggerConfig,
    mode: str = "append",
    printed: str | None = None,
) -> RunReport:
    """Update the tables in ``output`` exactly once per micro-batch using ``process_batch``.

    The batch ID is committed with the tables, which makes the write idempotent when Spark replays
    a batch because the job stopped just after that commit. A query that has lost its checkpoint is
    rejected, since it would reprocess and double-count all input.

    ``printed`` names a windowed table; the earliest windows each batch writes to it are printed.
    """
    store = Store(stream_df.sparkSession, output)
    fs = FileSystem(stream_df.sparkSession, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(fs.read_text(f"{_checkpoint(output)}/metadata"))["id"]
        base_snapshot = store.snapshot()
        progress = {"stream": query_id, "batch": batch_id}
        committed_progress = base_snapshot.progress or {}
        if progress.items() <= committed_progress.items():
            # A replayed batch must still be evaluated so that Spark commits its state store.
            batch_df.write.format("noop").mode("append").save()
        elif committed_progress and (
            committed_progress.get("stream") != query_id
            or committed_progress["batch"] > batch_id
        ):
            raise RuntimeError(
                f"The tables in {output} were written with another checkpoint"
            )
        else:
            # The batch uses the query's own session, so configure it directly instead of creating
            # a separate session for each split.
            open_files_conf = {runtime.OPEN_FILES_SETTING: str(runtime.OPEN_FILES)}
            runtime.apply_defaults(batch_df.sparkSession, open_files_conf)
            with runtime.temporary_scratch(store.spark), store.commit() as commit:
                process_batch(batch_df, commit)
                if printed:
                    _print_changes(base_snapshot, commit, printed, batch_id)
                for table in commit.tables:
                    commit.compact(table)
                commit.progress = (commit.progress or {}) | progress

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return run(stream_df.sparkSession, writer, output, pace)
