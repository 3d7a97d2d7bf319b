"""Spark session setup, shared scratch storage and execution helpers used by all jobs."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from hexmill.sources.filesystem import FileSystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_EVENT_WAIT_SECONDS = 2.0

# Clean up shuffle files when a query finishes instead of waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Maximum concurrent file writers per task. Once it is reached, Spark sorts the remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32

# Keep streaming state on local disk instead of the heap so its size is not limited by memory.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _new_scratch_dir_name() -> str:
    return f"hexmill-{uuid.uuid4().hex}"


_scratch_dir_name: ContextVar[str] = ContextVar(
    "scratch folder", default=_new_scratch_dir_name()
)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def start_session(app_name: str = "hexmill") -> SparkSession:
    """Get or create a Spark session with the project's default configuration."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.shuffle.partitions": str(default_partitions(spark)),
        **ROCKSDB_STATE,
    }
    apply_defaults(spark, defaults)
    return spark


def default_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count: one per core, at least 200 on a cluster for scale-out."""
    return max(spark.sparkContext.defaultParallelism, 1 if is_local(spark) else 200)


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not set by the cluster or caller, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults with :func:`apply_defaults` for the duration of a ``with`` block."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, so other queries are unaffected."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def partitioned_writer(
    rows: DataFrame, *levels: str, open_files: int = OPEN_FILES
) -> DataFrameWriter:
    """Return a writer that partitions ``rows`` into ``key=value`` directories by ``levels``.

    By default, each task sorts its rows by the partition columns, so memory use grows with its
    input. This writer avoids the sort by keeping one file open per partition, up to ``open_files``
    or the session's configured limit. The limit is set on a cloned session so that concurrent
    writes are unaffected.
    """
    spark = rows.sparkSession
    if levels and spark.conf.get(OPEN_FILES_SETTING, None) is None:
        writer_session = clone_session(spark, {OPEN_FILES_SETTING: str(open_files)})
        # A union inherits the session of its left-hand DataFrame.
        rows = (
            writer_session.range(0).select().unionByName(rows, allowMissingColumns=True)
        )
    return rows.write.partitionBy(*levels)


def _configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster, executors would each
    see a different one and its content would vanish with the machine.
    """
    if not _configured_root(spark):
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hexmill-"))
    return _configured_root(spark).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's scratch directory under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{_scratch_dir_name.get()}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the ``with`` block on exit.

    DataFrames backed by that data, such as graph algorithm results, cannot be used afterwards.
    """
    dir_name = _new_scratch_dir_name()
    token = _scratch_dir_name.set(dir_name)
    try:
        yield
    finally:
        _scratch_dir_name.reset(token)
        if _configured_root(spark):
            scratch_dir = f"{checkpoint_root(spark)}/{dir_name}"
            FileSystem(spark, scratch_dir).delete(scratch_dir)


def materialize(
    rows: DataFrame,
    reader_session: SparkSession | None = None,
    folders_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics for choosing broadcast joins. Upstream shuffle files are no longer
    needed and are cleaned up immediately.
    The result is bound to ``reader_session``, which defaults to the session of ``rows``.
    ``folders_by`` is an optional partition column; filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with defaults_applied(spark, _RELEASE_SHUFFLES):
        writer = (
            rows.write if folders_by is None else partitioned_writer(rows, folders_by)
        )
        writer.parquet(path)
    return (reader_session or spark).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    materialized_df = materialize(rows.observe(observation, *metric_columns))
    # Metrics arrive in a listener event that may be dropped under load. Recompute them on timeout.
    deadline = time.monotonic() + _EVENT_WAIT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return materialized_df, observation.get
        time.sleep(0.002)
    return materialized_df, materialized_df.agg(*metric_columns).first().asDict()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows``, which is the file size for a plain scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
