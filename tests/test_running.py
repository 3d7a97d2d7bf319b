"""Tests for running aggregates and joins on skewed keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hexmill.operators import running
from hexmill.operators.common import skew_join, with_computed_columns
from tests.support import assert_rows_equal, create_df


def test_running_aggregates_match_sequential_scan(spark, any_group_size):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["rare"]
    rows = [
        (rng.choice(keys), rng.randrange(9), rng.randrange(-2, 3)) for _ in range(60)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1:])), lambda r: r[0]
    ):
        preceding = []
        for row in group:
            previous = preceding[-1] if preceding else None
            expected.append(
                (
                    *row,
                    len(preceding),
                    sum(preceding),
                    max(preceding, default=None),
                    previous,
                )
            )
            preceding.append(row[2])

    value_col = F.col("value")
    result_df = running.with_running_aggregates(
        create_df(spark, "key string, step int, value bigint", rows),
        ["key"],
        ["step", "value"],
        position=running.preceding_count(),
        total=running.preceding_sum(value_col),
        highest=running.preceding_max(value_col),
        last=running.previous_value(value_col),
    )
    assert_rows_equal(result_df, expected)


def test_duplicate_rows_are_numbered_without_partition_keys(spark, any_group_size):
    duplicates_df = create_df(spark, "value int", [(7,)] * 30)
    numbered_df = running.with_running_aggregates(
        duplicates_df, [], ["value"], position=running.preceding_count()
    )
    assert_rows_equal(numbered_df, [(7, position) for position in range(30)])


def test_only_oversized_groups_are_range_partitioned(spark, configure):
    configure(running.GROUP_LIMIT_SETTING, "10")
    df = create_df(spark, "key string", [("hot",)] * 95 + [("full",)] * 10)
    small_groups, oversized_groups = running.split_groups_by_size(df, ["key"])
    assert (small_groups.ranges, small_groups.rows.count()) == (None, 10)
    assert (oversized_groups.ranges, oversized_groups.rows.count()) == (10, 95)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_splits_hot_key_even_between_aggregations(
    spark, configure, capsys, key_type
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    join_key = (
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id"))
        .cast(key_type)
        .alias("key")
    )
    facts_df = spark.range(0, 40_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("noise")
    )
    key_counts_df = facts_df.groupBy("key").count()
    result_df = (
        skew_join(facts_df, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("noise"), F.max("count"))
    )
    assert len(result_df.collect()) == 20_001
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_computed_column_is_not_inlined_into_filters(spark, capsys):
    digits_col = F.regexp_extract(F.col("id").cast("string"), "[1-5]+", 0)
    with_computed_columns(spark.range(9), digits=digits_col).filter(
        "digits > '1' AND digits < '4'"
    ).explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1
