"""Price indicators over tumbling, epoch-aligned event-time windows.

A price change (the ``move`` column) is the difference between consecutive prices in one window.

``rsi``
    ``100 - 100 / (1 + G / L)``, where G is the average gain and L the average loss. Unlike the
    standard RSI, G averages only gains and L only losses, and a window with no losses scores 0.
``median_price``
    The exact median.
``max_gain``, ``max_loss``
    The maximum price change and the maximum negated price change. Either can be negative; both
    are null for a window with a single price.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.functions.time import MICROS_PER_SECOND, floor_to_multiple
from hexmill.operators.common import skew_join, union_all
from hexmill.operators.running import (
    GroupedRows,
    split_groups_by_size,
    previous_value,
    preceding_sum,
    with_running_aggregates,
)
from hexmill.runtime import materialize

# Window lengths in seconds.
HORIZONS = (30, 60, 300, 600)


def frame_seconds(horizons: Sequence[int]) -> int:
    """Return the frame length in seconds: the least common multiple of the horizons."""
    if not horizons or min(horizons) < 1:
        raise ValueError("Expected at least one horizon, each of a second or more")
    return math.lcm(*horizons)


def window_indicators(
    prices: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str | Column],
    horizons: Sequence[int] = HORIZONS,
    at_most: int | None = None,
) -> DataFrame:
    """Compute all indicators of the non-null ``price`` column per horizon, ``key`` and window.

    Prices are ordered by ``time_col``, then ``tie_breakers``. All horizons share one shuffle and
    one sort by key and frame. Frames too large for one task are range-partitioned; ``at_most``,
    a known upper bound on the number of prices, skips this skew check if it is small enough.
    """
    micros = F.unix_micros(time_col)
    frame_start = floor_to_multiple(micros, frame_seconds(horizons) * MICROS_PER_SECOND)
    framed_prices = prices.withColumns({"at": micros, "frame": frame_start})
    summaries = union_all(
        _aggregate_indicators(frames, tie_breakers, sorted(set(horizons)))
        for frames in split_groups_by_size(framed_prices, [key, "frame"], at_most)
    )
    relative_strength = F.coalesce(F.try_divide("mean_rise", "mean_fall"), F.lit(0.0))
    return summaries.select(
        "horizon_s",
        key,
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + _horizon_micros()).alias("window_end"),
        (100 - 100 / (1 + relative_strength)).alias("rsi"),
        "median_price",
        "max_gain",
        "max_loss",
    )


def _horizon_micros() -> Column:
    return F.col("horizon_s").cast("bigint") * MICROS_PER_SECOND


def _assign_windows(prices: DataFrame, horizons: list[int]) -> DataFrame:
    return prices.withColumn("horizon_s", F.explode(F.lit(horizons))).withColumn(
        "start", floor_to_multiple(F.col("at"), _horizon_micros())
    )


def _aggregate_indicators(
    frames: GroupedRows, tie_breakers: Sequence[str | Column], horizons: list[int]
) -> DataFrame:
    window_keys = [*frames.keys, "horizon_s", "start"]
    with_previous = frames.running(
        ["at", *tie_breakers],
        last_at=previous_value(F.col("at")),
        last_price=previous_value(F.col("price")),
    )
    in_same_window = F.col("last_at") >= F.col("start")
    changes = _assign_windows(with_previous, horizons).withColumn(
        "move", F.when(in_same_window, F.col("price") - F.col("last_price"))
    )
    change = F.col("move")
    aggregates = [
        F.avg(F.when(change > 0, change)).alias("mean_rise"),
        F.avg(F.when(change < 0, -change)).alias("mean_fall"),
        F.max(change).alias("max_gain"),
        (0.0 - F.min(change)).alias("max_loss"),
    ]
    if frames.ranges is None:
        return changes.groupBy(*window_keys).agg(
            *aggregates, F.median("price").alias("median_price")
        )
    medians = _distributed_medians(_assign_windows(frames.rows, horizons), window_keys)
    return changes.groupBy(*window_keys).agg(*aggregates).join(medians, window_keys)


def _distributed_medians(prices: DataFrame, window_keys: list[str]) -> DataFrame:
    """Compute exact medians from cumulative price counts, so no task must hold a whole window."""
    price_counts = materialize(
        prices.groupBy(*window_keys, "price").agg(F.count("*").alias("copies"))
    )
    window_sizes = price_counts.groupBy(*window_keys).agg(F.sum("copies").alias("size"))
    cumulative = with_running_aggregates(
        price_counts, window_keys, ["price"], below=preceding_sum(F.col("copies"))
    )
    count_below = F.col("below")
    count_at_or_below = F.col("below") + F.col("copies")
    size = F.col("size")
    return (
        skew_join(cumulative, window_sizes, window_keys)
        .filter((2 * count_below <= size) & (2 * count_at_or_below >= size))
        .groupBy(*window_keys)
        .agg(F.avg("price").alias("median_price"))
    )
