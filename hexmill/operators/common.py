"""DataFrame transformations shared across domains."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hexmill.runtime import estimated_bytes

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 512 << 10


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    After ``withColumns`` the optimizer inlines an expression into every filter and join condition
    that uses it, which multiplies the cost of parsing. A generator's output is not inlined.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    output_cols = dict.fromkeys([*rows.columns, *columns])
    return rows.select(*passthrough_cols, F.inline(F.array(record))).select(
        *output_cols
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to be split, to parallelize expensive per-row work.

    Larger inputs and streams are returned unchanged: they need no shuffle to use all cores.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    return (
        rows.repartition(parallelism)
        if _MIN_REPARTITION_BYTES < size_bytes < parallelism * _SPLIT_BYTES
        else rows
    )


def skew_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays parallel when ``rows`` is skewed on the join key.

    Spark broadcasts ``other`` if it is small enough. Otherwise adaptive query execution splits the
    skewed partitions, but only if the join's shuffles are not shared with an upstream or downstream
    aggregation. To ensure that, the join uses equivalent keys: the first key is replaced by its
    bitwise NOT if it is a long; otherwise a hash of the keys is added as an extra key.
    """
    first_key = join_keys[0]
    if (
        rows.schema[first_key].dataType
        == other.schema[first_key].dataType
        == LongType()
    ):
        inverted_key = {first_key: F.bitwise_not(first_key)}
        joined = rows.withColumns(inverted_key).join(
            other.withColumns(inverted_key), list(join_keys), how
        )
        return joined.withColumns(inverted_key)
    hash_key = {"_digest": F.hash(*join_keys)}
    joined = rows.withColumns(hash_key).join(
        other.withColumns(hash_key), [*join_keys, *hash_key], how
    )
    return joined.drop(*hash_key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_top_and_bottom_k(
    rows: DataFrame, metric_col: str, tie_breaker: str, k: int, high: str, low: str
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` rows by ``metric_col``, labelled in ``side``."""
    return union_all(
        rows.orderBy(order, tie_breaker).limit(k).select(F.lit(side).alias("side"), "*")
        for side, order in ((high, F.desc(metric_col)), (low, F.asc(metric_col)))
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)
