"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def floor_time(instant: Column, bucket_seconds: int) -> Column:
    """Truncate ``instant`` to the start of its epoch-aligned time bucket."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(instant), bucket_seconds * MICROS_PER_SECOND)
    )


def time_bucket_index(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``instant``, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))
