"""Sink used by all jobs: named Parquet tables in one directory, committed atomically.

Overwriting Parquet in place corrupts the table if a job fails mid-write, and appending duplicates
rows when a micro-batch is retried. Spark therefore always writes to new directories, and a small
commit manifest lists the directories that make up each table::

    output/_commits/0000000007.json
    output/<table>/<write id>/part=<partition>/*.parquet

Readers never see a partial commit. A store supports only one writer at a time.

A stream adds one directory per batch, containing only the changed rows. Every eight directories
of the same generation are compacted into one of the next generation. As a result, both the number
of directories per partition and write amplification grow logarithmically with the batch count.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexmill.runtime import cached, run_concurrently, partitioned_writer
from hexmill.sources.filesystem import FileSystem

_DEFAULT_PARTITION = "all"
_SPLITS = "splits"
_VERSION_COLUMN = "_version"
_COMPACTION_FAN_IN = 8


class MissingTableError(LookupError):
    """Raised when the requested table has not been committed."""


def partition_name(partition: Column) -> Column:
    """Convert a partition value to a partition name, mapping null and empty values to "none"."""
    return F.coalesce(F.nullif(partition.cast("string"), F.lit("")), F.lit("none"))


def collect_partition_names(df: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition names for the rows in ``df``."""
    return [
        name for (name,) in df.select(partition_name(partition)).distinct().collect()
    ]


def _partition_columns(partition: Column | None) -> dict[str, Column]:
    return {} if partition is None else {"part": partition_name(partition)}


def _compaction_generation(directory: str) -> int:
    return (
        int(match[1]) if (match := re.search(r"/folded-(\d+)-\w+$", directory)) else 0
    )


def _get_latest_records(versioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        versioned_df.groupBy(*keys)
        .agg(F.max_by(F.struct("*"), _VERSION_COLUMN).alias("row"))
        .select("row.*")
    )


class Snapshot:
    """A view of a store's tables as of a single commit.

    ``progress`` is writer-defined progress metadata, such as a micro-batch ID.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: dict[str, dict], progress: Any
    ):
        self.spark = spark
        self.path = path
        self.progress = progress
        self._tables = tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def partitions(self, table: str) -> list[str]:
        return sorted(self._folders_by_partition(table))

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, optionally limited to ``partitions``."""
        dirs_by_partition = self._folders_by_partition(table)
        selected_partitions = (
            dirs_by_partition
            if partitions is None
            else set(partitions) & dirs_by_partition.keys()
        )
        return [
            f"{self.path}/{directory}"
            for name in sorted(selected_partitions)
            for directory in dirs_by_partition[name]
        ]

    def all_folders(self) -> set[str]:
        return {
            directory for table in self._tables for directory in self.folders(table)
        }

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        if table not in self._tables:
            raise MissingTableError(
                f"{self.path} has no table {table!r}; it has {self.tables}"
            )
        keys = self._tables[table].get("keys")
        if keys is None:
            return self._scan(table, self.folders(table, partitions))
        selected_partitions = set(
            self.partitions(table) if partitions is None else partitions
        )
        multi_version_partitions = {
            name for name in selected_partitions if len(self.folders(table, [name])) > 1
        }
        single_version_df = self._scan(
            table, self.folders(table, selected_partitions - multi_version_partitions)
        )
        deduplicated_df = _get_latest_records(
            self._scan(table, self.folders(table, multi_version_partitions)), keys
        )
        return single_version_df.unionByName(deduplicated_df).drop(_VERSION_COLUMN)

    def _scan(self, table: str, directories: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(*directories)

    def copy(self) -> Snapshot:
        return Snapshot(self.spark, self.path, deepcopy(self._tables), self.progress)

    def since(self, base_snapshot: Snapshot) -> Snapshot:
        """Return an incremental snapshot with only the rows written after ``base_snapshot``."""
        base_dirs = base_snapshot.all_folders()
        tables = {}
        for table, metadata in self._tables.items():
            partitions = {
                name: new_dirs
                for name, directories in metadata["partitions"].items()
                if (
                    new_dirs := [
                        directory
                        for directory in directories
                        if f"{self.path}/{directory}" not in base_dirs
                    ]
                )
            }
            tables[table] = metadata | {"partitions": partitions}
        return Snapshot(self.spark, self.path, tables, self.progress)

    def _folders_by_partition(self, table: str) -> dict[str, list[str]]:
        return self._tables[table]["partitions"] if table in self._tables else {}


class Commit(Snapshot):
    """A set of changes published atomically. Reads on this object include its pending changes."""

    def __init__(self, fs: FileSystem, **snapshot_kwargs: Any):
        super().__init__(**snapshot_kwargs)
        self._files = fs
        self.written: set[str] = set()

    def clear(self, table: str, partitions: Iterable[str] | None = None) -> None:
        """Logically delete all rows in a table, or in the given partitions, as of this commit."""
        dirs_by_partition = self._folders_by_partition(table)
        for name in list(dirs_by_partition if partitions is None else partitions):
            dirs_by_partition.pop(name, None)

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> None:
        """Append rows. ``partition`` should be low-cardinality per write, e.g. a day or bucket."""
        directory = f"{table}/{uuid.uuid4().hex}"
        self._write(df, directory, partition)
        self._register(table, df.schema, directory, partitioned=partition is not None)

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition: Column | None = None,
        shared_as: str | None = None,
    ) -> None:
        """Append each row to its ``target_table`` in one pass, keeping only that table's columns.

        Unpartitioned tables can be written to a ``shared_as`` directory for downstream streams to
        read. That directory is written only once, even if the commit is retried, and never deleted.
        """
        if shared_as and partition is not None:
            raise ValueError("A shared folder cannot have partitions")
        batch_dir = shared_as or f"{_SPLITS}/{uuid.uuid4().hex}"
        required_columns = dict.fromkeys(
            name for column_names in columns_by_table.values() for name in column_names
        )
        tables_by_column = {
            name: [
                table for table in columns_by_table if name in columns_by_table[table]
            ]
            for name in required_columns
        }
        routed_df = df.select(
            *(
                F.when(target_table.isin(tables_by_column[name]), F.col(name)).alias(
                    name
                )
                for name in required_columns
            ),
            target_table.alias("table"),
        )
        partition_columns = _partition_columns(partition)
        writer = partitioned_writer(
            routed_df.withColumns(partition_columns), "table", *partition_columns
        )
        if shared_as:
            self._files.publish_folders(f"{self.path}/{batch_dir}", writer.parquet)
        else:
            writer.parquet(f"{self.path}/{batch_dir}")
        for table, column_names in columns_by_table.items():
            directory = f"{batch_dir}/table={table}"
            self._register(
                table, df.select(*column_names).schema, directory, partition is not None
            )
            if shared_as:
                self.written.discard(f"{self.path}/{directory}")

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite each named table with the given DataFrame."""
        for table in tables:
            self._tables.pop(table, None)
        run_concurrently(
            self.spark, *(partial(self.append, *item) for item in tables.items())
        )

    def merge(
        self,
        table: str,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
        affected_partitions: Sequence[str] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``df``, applying ``reduce_fn`` to old and new rows.

        Other partitions are neither read nor written. Pass ``affected_partitions`` if known.
        """
        if (
            partition is not None
            and affected_partitions is None
            and self.folders(table)
        ):
            with cached(df):
                self.merge(
                    table,
                    df,
                    reduce_fn,
                    partition,
                    collect_partition_names(df, partition),
                )
            return
        if self.folders(table, affected_partitions):
            df = self.read(table, affected_partitions).unionByName(df)
        self.clear(table, affected_partitions)
        self.append(table, reduce_fn(df), partition)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        """Insert or replace rows by ``keys``. The keys must determine the partition.

        Only ``df`` is written, and it is evaluated once. Readers resolve the latest version of
        each key (merge-on-read).
        """
        version = self._tables.get(table, {}).get("version", 0) + 1
        self.append(
            table,
            df.withColumn(_VERSION_COLUMN, F.lit(version).cast("long")),
            partition,
        )
        self._tables[table] |= {"keys": list(keys), "version": version}

    def compact(
        self, table: str, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact eligible directories. ``reduce_fn`` may reduce the rows to an equivalent set."""
        keys = self._tables[table].get("keys")
        for directories in self._folders_by_partition(table).values():
            while (
                len(candidates := directories[-_COMPACTION_FAN_IN:])
                == _COMPACTION_FAN_IN
            ):
                if _compaction_generation(candidates[0]) > _compaction_generation(
                    candidates[-1]
                ):
                    break
                df = self._scan(
                    table, [f"{self.path}/{directory}" for directory in candidates]
                )
                df = df if keys is None else _get_latest_records(df, keys)
                compacted_dir = f"{table}/folded-{_compaction_generation(candidates[-1]) + 1}-{uuid.uuid4().hex}"
                self._write(
                    df if reduce_fn is None else reduce_fn(df), compacted_dir, None
                )
                self.written.add(f"{self.path}/{compacted_dir}")
                directories[-_COMPACTION_FAN_IN:] = [compacted_dir]

    def to_json(self) -> str:
        return json.dumps({"tables": self._tables, "progress": self.progress})

    def _write(self, df: DataFrame, directory: str, partition: Column | None) -> None:
        partition_columns = _partition_columns(partition)
        df.withColumns(partition_columns).write.partitionBy(*partition_columns).parquet(
            f"{self.path}/{directory}"
        )

    def _register(
        self, table: str, schema: StructType, directory: str, partitioned: bool
    ) -> None:
        dirs_by_partition = self._folders_by_partition(table)
        names = self._files.names(f"{self.path}/{directory}")
        if partitioned:
            new_dirs = {
                unquote(name.removeprefix("part=")): f"{directory}/{name}"
                for name in names
            }
        else:
            new_dirs = {_DEFAULT_PARTITION: directory} if names else {}
        for name, leaf_dir in new_dirs.items():
            dirs_by_partition.setdefault(name, []).append(leaf_dir)
            self.written.add(f"{self.path}/{leaf_dir}")
        metadata = {"schema": schema.jsonValue(), "partitions": dirs_by_partition}
        self._tables[table] = self._tables.get(table, {}) | metadata


class Store:
    """A transactional table store in a job's output directory.

    A long-running writer deletes its own files once its last ``retained_commits`` commits no longer
    reference them. Files from earlier runs are never deleted; see :meth:`unused_folders`.
    """

    def __init__(self, spark: SparkSession, path: str, retained_commits: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._retained_commits = max(retained_commits, 1)
        self._own_folders: set[str] = set()
        self._own_commits: deque[tuple[int, set[str]]] = deque()

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.path, **self._load(self._version()))

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes in a ``with`` block and commit them if it exits without an exception."""
        version = self._version()
        commit = Commit(
            self._files, spark=self.spark, path=self.path, **self._load(version)
        )
        yield commit
        self._files.publish_text(self._commit_file(version + 1), commit.to_json())
        self._own_folders |= commit.written
        self._own_commits.append((version + 1, commit.all_folders()))
        self._expire_own_files()

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the named tables in a single commit."""
        with self.commit() as commit:
            commit.replace(**tables)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories, which may be deleted while no job is writing."""
        snapshot = self.snapshot()
        referenced_dirs = {
            re.sub(r"(/(table|part)=[^/]*)+$", "", directory)
            for directory in snapshot.all_folders()
        }
        write_dirs = (
            f"{self.path}/{table}/{name}"
            for table in (*snapshot.tables, _SPLITS)
            for name in self._files.names(f"{self.path}/{table}")
        )
        return [
            directory for directory in write_dirs if directory not in referenced_dirs
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _version(self) -> int:
        latest_manifest = self._files.last_match(self.path, "_commits/[0-9]*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _load(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"tables": {}, "progress": None}
        return json.loads(self._files.read_text(self._commit_file(version)))

    def _expire_own_files(self) -> None:
        if len(self._own_commits) <= self._retained_commits:
            return
        oldest_version, _ = self._own_commits.popleft()
        self._files.delete(self._commit_file(oldest_version))
        expired_dirs = self._own_folders.difference(
            *(directories for _, directories in self._own_commits)
        )
        for directory in expired_dirs:
            self._files.delete(directory)
        self._own_folders -= expired_dirs
