"""Strict string parsers that return null for invalid input.

Spark's built-in casts are too permissive for dirty feeds: they accept 'NaN' and '1d' as numbers and
'2022' as a timestamp, and they interpret timestamps without an offset in the session time zone.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_COMMON_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)
# Separators and seconds are optional; fractional seconds may use a decimal point or comma.
_ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"T([0-9]{2})(:?)([0-9]{2})(?:\6([0-9]{2})(?:[.,]([0-9]++))?)?"
)


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Return false for null, NaN and infinities."""
    return F.coalesce(F.abs(number) <= sys.float_info.max, F.lit(False))


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, ignoring surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_instant(text: Column) -> Column:
    """Parse a valid ISO-8601 timestamp, assuming UTC if it has no offset."""
    # Zero-pad to fill in missing components, then remove the seconds padding if it wasn't needed.
    padded = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, r"$1-$3-$4T$5:$7:00$8.$9\0")
    normalized = F.regexp_replace(padded, r":00(?=[0-9]{2}\.)", ":")
    return (
        F.when(text.rlike(rf"{_COMMON_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_COMMON_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), normalized
        )
        .when(
            text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}\z"), F.concat(normalized, F.lit("Z"))
        )
        .try_cast("timestamp")
    )


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def parse_decimal_comma(text: Column) -> Column:
    """Parse a finite double with a decimal comma or point, ignoring surrounding whitespace."""
    return parse_double(strip_whitespace(F.translate(text, ",", ".")))
