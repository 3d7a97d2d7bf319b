"""Shared test helpers."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexmill.sources import schemas

BASE_TIMESTAMP = datetime(2024, 11, 1, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return :data:`BASE_TIMESTAMP` plus ``seconds``, or None if ``seconds`` is None."""
    return None if seconds is None else BASE_TIMESTAMP + timedelta(seconds=seconds)


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local session with an unusual time zone to expose time zone dependencies."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in result order, with timezone-aware timestamps."""
    return _table_to_tuples(df.toArrow())


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, to limit the effect of rounding errors."""

    def to_text(value: object) -> str:
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    exact_values = tuple(
        "" if isinstance(value, float) else to_text(value) for value in row
    )
    return exact_values, tuple(value for value in row if isinstance(value, float))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    df: DataFrame, expected: list[tuple], ordered: bool = False
) -> None:
    actual = collect_rows(df)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def query_duckdb_table(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def query_duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    return _table_to_tuples(query_duckdb_table(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names and rows match the DuckDB result.

    Row order is checked only if the query ends with an ORDER BY.
    """
    expected = query_duckdb_table(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(
        df,
        _table_to_tuples(expected),
        ordered=bool(re.search(r"ORDER BY [^()]*\Z", sql)),
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_last_execution_id()
    yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        if (execution := status_store.execution(execution_id)).isDefined():
            plans.append(execution.get().physicalPlanDescription())


def has_sort_on_column(plans: list[str], column: str) -> bool:
    """Return whether any plan from :func:`executed_plans` has ``column`` as a leading ASC key."""
    return any(re.search(rf"Arguments: \[{column}#\d+L? ASC", plan) for plan in plans)


def make_sql_test_cases(queries: object, statements: object) -> list:
    """Build a test case for each query function whose uppercased name matches a SQL constant."""
    return [
        pytest.param(function, getattr(statements, name.upper()), id=name)
        for name, function in vars(queries).items()
        if callable(function)
        and not name.startswith("_")
        and hasattr(statements, name.upper())
    ]


def assert_approx_quantile(
    estimate: float, values: list[float], quantile: float, relative_error: float
) -> None:
    """Assert that the estimate is one of the values and its rank is within tolerance.

    The rank may differ from ``quantile * n`` by at most ``relative_error * n + 1``.
    """
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    assert any(
        abs(rank - quantile * len(values)) <= relative_error * len(values) + 1
        for rank in ranks
    )


class StreamInputDirectory:
    """An input directory that simulates files arriving in order for a streaming source."""

    def __init__(self, folder: Path, schema: str | None = None):
        folder.mkdir(parents=True)
        self.folder = folder
        self.path = str(folder)
        self.schema = schema
        self._delivered = 0

    def deliver(self, rows: list) -> None:
        """Write the rows to a new Parquet file, or to a text file if no schema is set."""
        self._delivered += 1
        file = (
            self.folder / f"{self._delivered:04d}.{'parquet' if self.schema else 'log'}"
        )
        if self.schema:
            pq.write_table(create_arrow_table(rows, self.schema), file)
        else:
            file.write_text("".join(f"{line}\n" for line in rows), encoding="utf-8")
        arrival_time = BASE_TIMESTAMP.timestamp() + self._delivered
        os.utime(file, (arrival_time, arrival_time))


def make_log_line(
    ip: str = "10.0.0.1",
    time: str = "07/May/2024:13:05:09 +0200",
    request: str = "GET /index.html HTTP/1.1",
    status: int | str = 200,
    referrer: str = "-",
    agent: str = "Browser/1",
) -> str:
    """Build a line in Combined Log Format. All clients and sites in the tests are fictitious."""
    return f'{ip} - - [{time}] "{request}" {status} 512 "{referrer}" "{agent}"'


def make_price_levels(*pairs: tuple[float | None, float | None]) -> list[dict]:
    return [{"price": price, "size": size} for price, size in pairs]


def make_book_message(
    symbol: str, seconds: float, bids=(), asks=(), reset: bool = False
) -> str:
    """Build an order-book message as double-encoded JSON, the format used on the topic."""
    book = {
        "symbol": symbol,
        "timestamp": timestamp_at(seconds).isoformat(),
        "bids": make_price_levels(*bids),
        "asks": make_price_levels(*asks),
        "reset": reset,
    }
    return json.dumps(json.dumps(book))


def make_price_records(prices: dict[int, float]) -> list[tuple]:
    """Build topic records for one symbol from a mapping of seconds to bid prices."""
    return [
        (s, make_book_message("A", s, [(price, 1)]), timestamp_at(s))
        for s, price in prices.items()
    ]


def make_reading(
    sensor_id, value, seconds=0, parameter: str = "pm25", delivered: float = 0
) -> tuple:
    """Build a raw air-quality reading row."""
    time = None if seconds is None else timestamp_at(seconds).isoformat()
    return (
        sensor_id and str(sensor_id),
        0,
        time,
        parameter,
        "µg/m³",
        str(value),
        timestamp_at(delivered),
    )


def make_station(
    city: str | None, country: str | None, *sensor_ids: int | None
) -> tuple:
    sensors = [{"id": sensor_id, "name": None} for sensor_id in sensor_ids]
    return (
        0,
        None,
        city,
        None if country is None else {"code": None, "name": country},
        sensors,
    )


def make_tick(
    trade_id, price, seconds, received=None, product: str = "A", side: str = "buy"
) -> tuple:
    received_at = timestamp_at(seconds if received is None else received)
    return (
        trade_id,
        product,
        side,
        price,
        1.0,
        None,
        None,
        timestamp_at(seconds),
        received_at,
    )


def make_heartbeat(
    trade_id, received, product: str = "A", time: datetime | None = None
) -> tuple:
    return (trade_id, product, time, timestamp_at(received))
