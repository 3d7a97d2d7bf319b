"""Exact running aggregates over ordered groups that stay parallel under data skew.

A window function processes each group in a single task. That is the fastest plan for groups of
moderate size, so it is used for them. A group too large for one task to sort is range-partitioned
by its sort order instead. Each range is scanned independently, and its results are combined with
one partial aggregate row per preceding range.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hexmill.operators.common import skew_join, union_all
from hexmill.runtime import materialize, materialize_with_metrics

GROUP_LIMIT_SETTING = "spark.hexmill.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 4_000_000

# Up to this many rows, sorting in a single task is faster than range partitioning.
_MIN_GROUP_LIMIT = 300_000


def get_group_limit(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum group size for a single task: the rows per core, clamped to bounds."""
    rows_per_core = max(
        total_rows // spark.sparkContext.defaultParallelism, _MIN_GROUP_LIMIT
    )
    return min(
        rows_per_core,
        int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))),
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be computed per range partition and merged."""

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    over_range: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def preceding_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows of the group; 0 for the first row."""
    return RunningAggregate(
        value,
        over_earlier=lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        over_range=lambda col, _: F.sum(col),
        combine=operator.add,
    )


def preceding_count() -> RunningAggregate:
    """Count the preceding rows of the group, giving a zero-based row number."""
    return preceding_sum(F.lit(1))


def preceding_max(value: Column) -> RunningAggregate:
    """Take the maximum ``value`` over the preceding rows of the group; null for the first row."""
    return RunningAggregate(
        value,
        over_earlier=lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        over_range=lambda col, _: F.max(col),
        combine=F.greatest,
    )


def previous_value(value: Column) -> RunningAggregate:
    """Take the previous row's ``value``, or null for the first row. ``value`` must be non-null."""
    return RunningAggregate(
        value,
        over_earlier=lambda col, window: F.lag(col).over(window),
        over_range=F.max_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys``. For oversized groups, ``ranges`` is the range partition count."""

    rows: DataFrame
    keys: Sequence[str]
    ranges: int | None = None

    def running(
        self, order_by: Sequence[str | Column], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregate columns. ``order_by`` is ascending, with nulls first."""
        if self.ranges is None:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            return self.rows.withColumns(
                {
                    name: agg.over_earlier(agg.value, window)
                    for name, agg in aggregates.items()
                }
            )
        return self._running_in_ranges(order_by, aggregates)

    def _running_in_ranges(
        self, order_by: Sequence[str | Column], aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        # Row IDs break ties so that a range boundary can fall between equal rows. Row and
        # partition IDs are materialized because they must be stable across task retries.
        with_row_ids = materialize(
            self.rows.withColumn("_serial", F.monotonically_increasing_id())
        )
        order_by = [*order_by, "_serial"]
        partitioned = materialize(
            with_row_ids.repartitionByRange(
                self.ranges, *self.keys, *order_by
            ).withColumn(
                "_piece", F.struct(*self.keys, F.spark_partition_id().alias("_range"))
            )
        )
        partials = partitioned.groupBy("_piece").agg(
            *(
                agg.over_range(agg.value, F.struct(*order_by)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        group_keys = [f"_piece.{key}" for key in self.keys]
        across_ranges = Window.partitionBy(*group_keys).orderBy("_piece._range")
        prefix_aggregates = F.struct(
            *(
                agg.over_earlier(F.col(name), across_ranges).alias(name)
                for name, agg in aggregates.items()
            )
        )
        within_range = Window.partitionBy("_piece").orderBy(*order_by)
        running_cols = {
            name: agg.combine(
                agg.over_earlier(agg.value, within_range), F.col("_carried")[name]
            )
            for name, agg in aggregates.items()
        }
        return (
            partitioned.join(
                partials.select("_piece", prefix_aggregates.alias("_carried")), "_piece"
            )
            .withColumns(running_cols)
            .drop("_piece", "_serial", "_carried")
        )


def split_groups_by_size(
    df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> list[GroupedRows]:
    """Separate groups that fit in one task from any oversized groups that need range partitioning.

    Counts the rows per group, unless the upper bound ``at_most`` is within the group limit. This
    reads ``df`` more than once, so materialize it first if it is expensive to compute.
    """
    spark = df.sparkSession
    if at_most is not None and at_most <= get_group_limit(spark):
        return [GroupedRows(df, keys)]
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    total_rows, max_group_size = (
        group_sizes.agg(F.sum("_size"), F.max("_size")).fillna(0).first()
    )
    limit = get_group_limit(spark, total_rows)
    if max_group_size <= limit:
        return [GroupedRows(df, keys)]

    def get_num_ranges(row_count: int) -> int:
        return max(row_count // limit + 1, spark.sparkContext.defaultParallelism)

    if not keys:
        return [GroupedRows(df, keys, get_num_ranges(total_rows))]
    group_key = F.struct(*keys).alias("_group")
    skewed_keys, metrics = materialize_with_metrics(
        group_sizes.filter(F.col("_size") > limit).select(group_key, "_size"),
        rows=F.sum("_size"),
    )
    keyed = df.select("*", group_key)
    num_ranges = get_num_ranges(metrics["rows"])
    return [
        GroupedRows(
            skew_join(keyed, skewed_keys, ["_group"], "left_anti").drop("_group"), keys
        ),
        GroupedRows(
            skew_join(keyed, skewed_keys, ["_group"], "left_semi").drop("_group"),
            keys,
            num_ranges,
        ),
    ]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    at_most: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``df``, grouped by ``keys`` and ascending by ``order_by``."""
    return union_all(
        grouped.running(order_by, **aggregates)
        for grouped in split_groups_by_size(df, keys, at_most)
    )
