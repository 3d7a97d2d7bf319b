"""Incrementally merge daily deliveries of air-quality readings into a merge-on-read table.

A delivery contains one new day plus a few late or corrected rows for several earlier days.
Rewriting those partitions every time would cause heavy write amplification, so the data is stored
in two tables, both partitioned by day and unique on sensor, parameter and time: the base table
``settled_readings`` and the much smaller delta table ``late_readings``. A partition is rewritten
only once it has accumulated enough late rows. :func:`current_readings` merges the two on read.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import utc_date
from hexmill.operators import air
from hexmill.operators.common import union_all
from hexmill.runtime import cached, run_concurrently, can_broadcast
from hexmill.sources import schemas
from hexmill.sources.store import Commit, Store, partition_name
from hexmill.sources.streams import record_stream
from hexmill.streaming.runner import TriggerConfig, run_transactional_stream

_SETTLED = "settled_readings"
_LATE = "late_readings"
_MERGED_SCHEMA = "sensors_id bigint, parameter string, ts timestamp, value double, delivered_at timestamp"


def merge_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    late_share: float = 0.1,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Merge new deliveries, deduplicating resent rows and applying corrections.

    ``deliveries`` is a directory of Parquet files; only unprocessed files are read. A delivery (the
    rows sharing a ``delivered_at``) may span any number of files and runs. Each micro-batch is one
    commit, so an interrupted run resumes with the remaining files. A daily partition is rewritten
    when its late rows exceed ``late_share`` of its settled rows; with 0, ``settled_readings`` alone
    is always up to date. Invalid rows go to ``rejected_readings``.
    """
    is_valid = F.col("is_valid")

    def process_batch(raw_readings: DataFrame, commit: Commit) -> None:
        with cached(_prune_for_cache(air.validate_readings(raw_readings))) as validated:
            reject_columns = (
                "location_id",
                "parameter",
                *air.RAW_COLUMNS,
                "delivered_at",
            )
            accepted = validated.filter(is_valid).select(
                *air.READING_KEY, "value", "delivered_at"
            )
            commit.append(
                "rejected_readings", validated.filter(~is_valid).select(*reject_columns)
            )
            _upsert(commit, accepted, late_share)

    readings_stream = record_stream(
        spark, deliveries, schemas.AIR_READINGS, "parquet", pace.files_per_batch
    )
    run_transactional_stream(readings_stream, process_batch, output, pace)
    return Store(spark, output)


def current_readings(store: Store) -> DataFrame:
    """Return the latest version of each reading: sensors_id, parameter, ts, value, delivered_at."""
    snapshot = store.snapshot()
    if _SETTLED not in snapshot.tables:
        return store.spark.createDataFrame([], _MERGED_SCHEMA)
    late_days = snapshot.partitions(_LATE)
    unchanged = snapshot.read(
        _SETTLED, set(snapshot.partitions(_SETTLED)) - set(late_days)
    )
    if not late_days:
        return unchanged
    settled = snapshot.read(_SETTLED, late_days)
    late = snapshot.read(_LATE)
    key_columns = list(air.READING_KEY)
    if can_broadcast(late.select(key_columns)):
        # With broadcast joins, only settled rows that share a key with a late row are shuffled.
        latest = air.latest_readings(
            settled.join(late, key_columns, "left_semi").unionByName(late)
        )
        return union_all(
            [unchanged, settled.join(late, key_columns, "left_anti"), latest]
        )
    # Each key has at most two rows, so partial aggregation before the shuffle only adds a sort.
    versions = settled.unionByName(late).repartition(*key_columns)
    return union_all([unchanged, air.latest_readings(versions)])


def _prune_for_cache(validated: DataFrame) -> DataFrame:
    """Prune readings before caching: only rejected rows need their location id and raw text."""
    reject_columns = (
        F.when(~F.col("is_valid"), F.col(name)).alias(name)
        for name in ("location_id", *air.RAW_COLUMNS)
    )
    return validated.select(
        *air.READING_KEY, "value", "delivered_at", "is_valid", *reject_columns
    )


def _upsert(commit: Commit, readings: DataFrame, late_share: float) -> None:
    """Upsert valid readings, tracking the rows routed per table and day in ``commit.progress``."""
    commit.progress = commit.progress or {_SETTLED: {}, _LATE: {}}
    settled_counts = commit.progress[_SETTLED]
    late_counts = commit.progress[_LATE]
    day = utc_date(F.col("ts"))
    days_by_table = defaultdict(list)
    for partition, count in readings.groupBy(partition_name(day)).count().collect():
        late_counts[partition] = late_counts.get(partition, 0) + count
        if late_counts[partition] > late_share * settled_counts.get(partition, 0):
            settled_counts[partition] = settled_counts.get(
                partition, 0
            ) + late_counts.pop(partition)
        days_by_table[_LATE if partition in late_counts else _SETTLED].append(partition)

    merges = []
    for table, days in days_by_table.items():
        updates = readings.filter(partition_name(day).isin(days))
        if table == _SETTLED and commit.folders(_LATE, days):
            updates = updates.unionByName(commit.read(_LATE, days))
            commit.clear(_LATE, days)
        merges.append(
            partial(commit.merge, table, updates, air.latest_readings, day, days)
        )
    run_concurrently(commit.spark, *merges)
