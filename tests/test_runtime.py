"""Tests for scratch storage and Spark session helpers."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hexmill import runtime
from tests.support import assert_rows_equal, executed_plans, has_sort_on_column


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df, metrics = runtime.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        urlparse(file).path.startswith(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )


def test_metrics_are_recomputed_on_event_timeout(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_EVENT_WAIT_SECONDS", 0)
    assert runtime.materialize_with_metrics(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }


def test_materialize_with_metrics_handles_empty_input(spark):
    empty_df = spark.range(5).join(spark.range(9, 12), "id")
    materialized_df, metrics = runtime.materialize_with_metrics(
        empty_df, rows=F.count("*"), top=F.max("id")
    )
    assert (materialized_df.count(), metrics) == (0, {"rows": 0, "top": None})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    def create_scratch_file():
        return Path(urlparse(runtime.materialize(spark.range(1)).inputFiles()[0]).path)

    unrelated_file = Path(runtime.checkpoint_root(spark)) / "kept.txt"
    unrelated_file.write_text("another job's file")
    existing_file = create_scratch_file()
    with runtime.temporary_scratch(spark):
        scoped_files = [
            create_scratch_file(),
            *runtime.run_concurrently(spark, create_scratch_file),
        ]
    assert unrelated_file.exists() and existing_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "12345")
    cloned_session = runtime.clone_session(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    assert cloned_session.conf.get("spark.sql.files.maxPartitionBytes") == "12345"
    assert cloned_session.conf.get("spark.sql.adaptive.enabled") == "false"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_partitioned_materialize_avoids_sort_and_preserves_session_config(spark):
    df = spark.range(30).selectExpr("id", "id % 3 AS kind")
    with executed_plans(spark) as plans:
        materialized_df = runtime.materialize(df, folders_by="kind")
    assert plans and not has_sort_on_column(plans, "kind")
    assert_rows_equal(materialized_df, [(row_id, row_id % 3) for row_id in range(30)])
    assert spark.conf.get(runtime.OPEN_FILES_SETTING, None) is None


def test_writer_preserves_rows_when_partitions_exceed_open_file_limit(spark, output):
    df = spark.range(60).selectExpr("id", "nullif(id % 7, 0) AS kind")
    runtime.partitioned_writer(df, "kind", open_files=2).parquet(output)
    assert_rows_equal(
        spark.read.parquet(output),
        [(row_id, row_id % 7 or None) for row_id in range(60)],
    )
