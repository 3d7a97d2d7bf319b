"""Look up IPv4 addresses in a table of non-overlapping address ranges.

Spark runs a plain ``between`` range join as a nested loop, so ranges are bucketed by the address
blocks they overlap and the lookup becomes an equi-join on the block. Narrow ranges use small blocks
and wide ranges use large ones. This limits both range replication and ranges per block: an address
is compared with at most 256 narrow and 17 wide ranges, however the ranges are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmill.functions.parsing import parse_double
from hexmill.functions.weblog import address_number
from hexmill.operators.common import with_computed_columns

_SMALL_BLOCK_SIZE = 256
_LARGE_BLOCK_SIZE = 65_536
_WIDE_RANGE_THRESHOLD = 4_096


def filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Keep ranges whose ``loc`` is two comma-separated numbers: ip_start, ip_end, lat, lon."""
    split_ranges = ranges.withColumn("parts", F.split("loc", ",")).filter(
        F.size("parts") == 2
    )
    lat, lon = (parse_double(F.get("parts", index)) for index in (0, 1))
    parsed_ranges = with_computed_columns(split_ranges, lat=lat, lon=lon)
    return parsed_ranges.select("ip_start", "ip_end", "lat", "lon").dropna()


def geolocate_clients(clients: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` to rows with distinct ``ip``, dropping rows that match no range."""
    ip_start = F.col("ip_start")
    ip_end = F.col("ip_end")
    block_size = F.col("block_size")
    range_block_size = F.when(
        ip_end - ip_start < _WIDE_RANGE_THRESHOLD, _SMALL_BLOCK_SIZE
    ).otherwise(_LARGE_BLOCK_SIZE)
    range_blocks = (
        filter_valid_ranges(ranges)
        .withColumn("block_size", range_block_size)
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(ip_start / block_size), F.floor(ip_end / block_size))
            ),
        )
    )
    client_blocks = (
        with_computed_columns(clients, address=address_number(F.col("ip")))
        .withColumn(
            "block_size", F.explode(F.lit([_SMALL_BLOCK_SIZE, _LARGE_BLOCK_SIZE]))
        )
        .withColumn("block", F.floor(F.col("address") / block_size))
    )
    return (
        client_blocks.join(range_blocks, ["block_size", "block"])
        .filter(F.col("address").between(ip_start, ip_end))
        .select(*clients.columns, "lat", "lon")
    )
