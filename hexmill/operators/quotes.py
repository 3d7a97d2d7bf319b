"""Compute the best bid and ask per order-book update without replaying a symbol in one task.

Each symbol's updates are numbered by position. A price level is active over an interval of
positions, from the update that sets it to the next one that changes it or resets the book. The
best price at a position is an aggregate over the intervals covering it, with no sequential state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.operators.books import explode_level_changes, mid_price
from hexmill.operators.common import skew_join
from hexmill.operators.running import (
    previous_value,
    preceding_count,
    preceding_sum,
    with_running_aggregates,
)
from hexmill.runtime import materialize_with_metrics

# Positions are partitioned in blocks of 2 ** _BLOCK_BITS.
_BLOCK_BITS = 10


def best_quotes(books: DataFrame) -> DataFrame:
    """Return book_seq, symbol, timestamp, best_bid, best_ask and mid_price after each update.

    Each symbol starts with an empty book, and its updates are applied in order of timestamp, then
    book_seq. A size of 0 or less removes a price level; ``reset`` clears both sides first.
    """
    reset_flag = F.coalesce("reset", F.lit(False)).cast("int")
    numbered = with_running_aggregates(
        books,
        ["symbol"],
        ["timestamp", "book_seq"],
        position=preceding_count(),
        era=preceding_sum(reset_flag),
    )
    updates, metrics = materialize_with_metrics(
        numbered.withColumn("era", F.col("era") + reset_flag),
        levels=F.sum(F.greatest(F.size("bids"), F.size("asks"), F.lit(0))),
    )
    quotes = _best_prices_by_position(
        _price_level_intervals(updates, metrics["levels"] or 0)
    )
    return updates.join(quotes, ["symbol", "position"], "left").select(
        "book_seq",
        "symbol",
        "timestamp",
        "best_bid",
        "best_ask",
        mid_price(F.col("best_bid"), F.col("best_ask")).alias("mid_price"),
    )


def _price_level_intervals(updates: DataFrame, levels_per_side: int) -> DataFrame:
    """Return each level's active interval: symbol, first, stop (exclusive), best_bid/best_ask."""
    changes = with_running_aggregates(
        explode_level_changes(updates, "symbol", "era", "position"),
        ["symbol", "era", "side", "price"],
        [-F.col("position"), -F.col("list_index")],
        at_most=levels_per_side,
        next_change=previous_value(F.col("position")),
    )
    reset_boundaries = updates.groupBy("symbol", "era").agg(
        (F.max("position") + 1).alias("era_end")
    )
    return (
        skew_join(
            changes.filter(F.col("size") > 0), reset_boundaries, ["symbol", "era"]
        )
        .select(
            "symbol",
            F.col("position").alias("first"),
            F.coalesce("next_change", "era_end").alias("stop"),
            F.when(F.col("side") == "bid", F.col("price")).alias("best_bid"),
            F.when(F.col("side") == "ask", F.col("price")).alias("best_ask"),
        )
        .filter(F.col("first") < F.col("stop"))
    )


def _aggregate_best_prices(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("symbol", *keys).agg(
        F.max("best_bid").alias("best_bid"), F.min("best_ask").alias("best_ask")
    )


def _shift_right(value: Column, num_bits: Column | int) -> Column:
    return F.call_function("shiftright", value, F.lit(num_bits))


def _shift_left(value: Column, num_bits: Column | int) -> Column:
    return F.call_function("shiftleft", value, F.lit(num_bits))


def _best_prices_by_position(intervals: DataFrame) -> DataFrame:
    """Return the best prices at each covered position: symbol, position, best_bid, best_ask.

    Exploding every interval into positions would cost O(updates * book depth). Instead, each is
    decomposed into segment tree nodes (``cell``) of 1, 2, 4, ... positions, at most two per
    height, keeping only the best price per node. A position belongs to one node per height, so
    the cost is O(n log n).
    """
    start = F.col("first")
    stop = F.col("stop")
    height = F.col("height")
    heights = F.sequence(F.lit(0), F.length(F.bin(stop - start)) - 1)
    left = _shift_right(start - 1, height) + 1
    right = _shift_right(stop, height)
    boundary_nodes = F.array(
        F.when(left % 2 == 1, left), F.when(right % 2 == 1, right - 1)
    )
    nodes = _aggregate_best_prices(
        intervals.withColumn("height", F.explode(heights))
        .filter(left < right)
        .withColumn("cell", F.explode(boundary_nodes))
        .filter(F.col("cell").isNotNull()),
        "height",
        "cell",
    )

    low = _shift_left(F.col("cell"), height)
    high = _shift_left(F.col("cell") + 1, height) - 1
    blocks = F.sequence(_shift_right(low, _BLOCK_BITS), _shift_right(high, _BLOCK_BITS))
    positions = F.sequence(
        F.greatest(low, _shift_left(F.col("block"), _BLOCK_BITS)),
        F.least(high, _shift_left(F.col("block") + 1, _BLOCK_BITS) - 1),
    )
    position_prices = (
        nodes.withColumn("block", F.explode(blocks))
        .repartition("symbol", "block")
        .withColumn("position", F.explode(positions))
    )
    return _aggregate_best_prices(position_prices, "block", "position").drop("block")
