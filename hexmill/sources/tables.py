"""Raw tables stored as ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexmill.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Return a glob pattern for the table. Streaming reads accept a single file only as a glob."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
