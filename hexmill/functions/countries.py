"""Expressions that normalize country names and regions across sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmill.functions.parsing import strip_whitespace

Rules = Sequence[tuple[str, str]]

# Country name normalization rules as (pattern, replacement), applied in order.
NAME_RULES: Rules = (
    ("&", "and"),
    (", The", ""),
    (r"Rep\.", "Republic"),
    ("Korea, North", "North Korea"),
    ("Korea, South", "South Korea"),
    (r"Is\.", "Island"),
    ("Islands", "Island"),
    (r"(?U)Is(?:\s+|\z)", "Island"),
    ("(?s)Congo.*", "Congo"),
    ("(?s)Micronesia.*", "Micronesia"),
)

# Mappings as (region substring, continent); the first match wins.
CONTINENT_RULES: Rules = (
    ("ASIA", "Asia"),
    ("AFRICA", "Africa"),
    ("BALTICS", "Europe"),
    ("EUROPE", "Europe"),
    ("IND. STATES", "Asia"),
    ("LATIN AMER", "South America"),
    ("NEAR EAST", "Africa"),
    ("NORTHERN AMERICA", "North America"),
)


def country_key(name: Column, rules: Rules = NAME_RULES) -> Column:
    """Normalize a country name for use as a join key, preserving case and accents."""
    for pattern, replacement in rules:
        name = F.regexp_replace(name, pattern, replacement)
    return strip_whitespace(name)


def continent(region: Column, rules: Rules = CONTINENT_RULES) -> Column:
    """Map a region to its continent. Return 'Other' if no rule matches, or null for null input."""
    case_expr = F.when(region.isNull(), None)
    for substring, name in rules:
        case_expr = case_expr.when(region.contains(substring), name)
    return case_expr.otherwise("Other")
