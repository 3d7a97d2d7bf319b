"""Tests for atomic multi-table commits and file retention."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hexmill.sources.store import Store
from tests.support import (
    assert_rows_equal,
    executed_plans,
    create_df,
    has_sort_on_column,
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, "day string, key string, value int", list(records)
    )


def test_failed_commit_leaves_existing_tables_unchanged(spark, output, rows):
    store = Store(spark, output)
    store.replace(first=rows(("mon", "a", 1)))
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.replace(first=rows(("mon", "a", 2)), second=rows())
        raise ZeroDivisionError
    assert_rows_equal(store.read("first"), [("mon", "a", 1)])
    with pytest.raises(LookupError, match="no table 'second'"):
        store.read("second")


def test_rerun_replaces_table_but_retains_files_from_previous_run(spark, output, rows):
    Store(spark, output).replace(report=rows(("mon", "a", 1)))
    (previous_folder,) = Store(spark, output).snapshot().folders("report")
    rerun_store = Store(spark, output, retained_commits=1)
    for value in (2, 3, 4):
        rerun_store.replace(report=rows(("mon", "a", value)))
    assert_rows_equal(rerun_store.read("report"), [("mon", "a", 4)])
    assert rerun_store.unused_folders() == [previous_folder]
    assert Path(previous_folder).exists()


def test_upsert_replaces_by_key_and_preserves_other_partitions(spark, output, rows):
    store = Store(spark, output)
    initial_df = rows(
        ("mon", "a", 1), ("t:/e", "a", 2), ("t:/e", None, 3), (None, "a", 4)
    )
    with store.commit() as commit:
        commit.upsert("table", initial_df, ["day", "key"], F.col("day"))
    unchanged_folders = store.snapshot().folders("table", ["mon"])
    updates = [("t:/e", None, 30), (None, "a", 40), ("wed", "a", 50)]
    with store.commit() as commit:
        commit.upsert("table", rows(*updates), ["day", "key"], F.col("day"))
        commit.upsert("table", rows(), ["day", "key"], F.col("day"))
    assert_rows_equal(
        store.read("table"), [("mon", "a", 1), ("t:/e", "a", 2), *updates]
    )
    assert store.snapshot().folders("table", ["mon"]) == unchanged_folders


def test_repeated_upserts_have_bounded_write_amplification(spark, output, rows):
    store = Store(spark, output, retained_commits=100)
    expected = {}
    for batch in range(50):
        updates = {f"key {batch}": batch, "hot": batch}
        expected |= updates
        with store.commit() as commit:
            commit.upsert(
                "table", rows(*(("mon", *item) for item in updates.items())), ["key"]
            )
            commit.compact("table")
            assert len(commit.folders("table")) <= 14
    assert_rows_equal(store.read("table").drop("day"), list(expected.items()))
    assert spark.read.parquet(f"{output}/table/*").count() <= 2 * 100


def test_split_routes_rows_and_selects_columns_per_table(spark, output, rows):
    store = Store(spark, output)
    columns_by_table = {"a": ("day", "value"), "b": ("day", "key"), "unused": ("key",)}
    for day in ("mon", "tue"):
        with store.commit() as commit:
            commit.split(
                rows((day, "a", 1), (day, "b", 2)),
                F.col("key"),
                columns_by_table,
                F.col("day"),
            )
            assert commit.since(store.snapshot()).partitions("a") == [day]
    assert_rows_equal(store.read("a"), [("mon", 1), ("tue", 1)])
    assert_rows_equal(store.read("b", ["tue"]), [("tue", "b")])
    assert (store.read("unused").columns, store.read("unused").count()) == (["key"], 0)


def test_split_does_not_sort_rows(spark, output, rows):
    store = Store(spark, output)
    mixed_df = rows(*(("mon", "ab"[n % 2], n) for n in range(20)))
    columns_by_table = {"a": ("day", "value"), "b": ("day", "value")}
    with executed_plans(spark) as plans, store.commit() as commit:
        commit.split(mixed_df, F.col("key"), columns_by_table, F.col("day"))
    assert plans and not has_sort_on_column(plans, "table")
    assert_rows_equal(store.read("a", ["mon"]), [("mon", n) for n in range(0, 20, 2)])
    assert_rows_equal(store.read("b", ["mon"]), [("mon", n) for n in range(1, 20, 2)])


def test_second_concurrent_writer_to_commit_fails(spark, output, rows):
    with pytest.raises(FileExistsError), Store(spark, output).commit():
        Store(spark, output).replace(table=rows())


def test_shared_folder_is_retained_after_its_commits_expire(spark, output):
    store = Store(spark, output, retained_commits=1)
    with store.commit() as commit:
        commit.split(
            spark.range(3), F.lit("numbers"), {"numbers": ["id"]}, shared_as="shared"
        )
    assert_rows_equal(store.read("numbers"), [(0,), (1,), (2,)])
    store.replace(numbers=spark.range(1))
    assert_rows_equal(
        spark.read.parquet(f"{output}/shared/table=numbers"), [(0,), (1,), (2,)]
    )
    assert store.unused_folders() == []
