"""Streaming jobs that process access-log files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import HOUR, floor_time, utc_date
from hexmill.operators import weblog
from hexmill.runtime import cached
from hexmill.sources.store import Commit
from hexmill.sources.streams import log_stream
from hexmill.streaming.runner import TriggerConfig, RunReport, run_transactional_stream


def status_counts(
    spark: SparkSession, logs: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunReport:
    """Maintain the ``status_counts`` table: request counts per UTC hour and status.

    Lines may arrive arbitrarily late, so counts are stored in the table rather than in streaming
    state, which could never be evicted. Invalid lines are recorded in ``rejected_lines``.
    """
    month = F.trunc(utc_date(F.col("hour")), "month")

    def sum_hits(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour", "status").agg(F.sum("hits").alias("hits"))

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        group_keys = {"hour": floor_time(F.col("ts"), HOUR), "status": F.col("status")}
        with cached(weblog.count_requests(batch_df, **group_keys)) as counts_df:
            commit.append("rejected_lines", weblog.get_reject_counts(counts_df))
            commit.merge(
                "status_counts", weblog.get_request_counts(counts_df), sum_hits, month
            )

    return run_transactional_stream(
        log_stream(spark, logs, pace.files_per_batch), process_batch, output, pace
    )


def busy_clients(
    spark: SparkSession,
    logs: str,
    output: str,
    limit: int = weblog.BUSY_LIMIT,
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Maintain ``busy_clients``: the clients whose cumulative request count exceeds ``limit``.

    Counts for all clients are kept in streaming state, so those under the limit survive a restart.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert("busy_clients", batch_df, ["ip"])

    clients_df = weblog.busy_clients(
        log_stream(spark, logs, pace.files_per_batch), limit
    )
    return run_transactional_stream(
        clients_df, process_batch, output, pace, mode="update"
    )
