"""Country and airport analyses.

Airports are pre-aggregated by raw country name before names are normalized or joined, so the
expensive steps process one row per spelling regardless of how many airports a country has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.functions.countries import (
    CONTINENT_RULES,
    NAME_RULES,
    Rules,
    continent,
    country_key,
)
from hexmill.functions.parsing import parse_decimal_comma
from hexmill.operators.common import (
    select_top_and_bottom_k,
    union_all,
    with_computed_columns,
)

METRES_PER_FOOT = 0.3048


def cast_rates(countries: DataFrame) -> DataFrame:
    """Parse birth and death rates as numbers; unparseable values become null."""
    return countries.withColumns(
        {
            rate_col: parse_decimal_comma(F.col(rate_col))
            for rate_col in ("birthrate", "deathrate")
        }
    )


def gdp_extremes(countries: DataFrame, k: int = 30) -> DataFrame:
    """Return birth and death rates of the top and bottom ``k`` countries by GDP that have them."""
    complete_countries = countries.select(
        "country", "birthrate", "deathrate", "gdp"
    ).dropna(subset=["birthrate", "deathrate", "gdp"])
    return cast_rates(
        select_top_and_bottom_k(
            complete_countries, "gdp", "country", k, high="richest", low="poorest"
        )
    )


def hexbin(points: DataFrame, x: str, y: str, grid_size: int = 20) -> DataFrame:
    """Count points in hexagonal cells: cx, cy, n (Carr et al., 1987).

    The points' extent is scaled to ``grid_size`` cells wide, with the row count chosen to keep the
    hexagons regular. Centres lie on an integer lattice and a second lattice offset by half a cell.
    """
    points = points.select(x, y).dropna()
    extent = points.agg(
        F.struct(
            F.struct(F.min(x).alias("low"), F.max(x).alias("high")).alias("x"),
            F.struct(F.min(y).alias("low"), F.max(y).alias("high")).alias("y"),
        )
    ).scalar()

    def scale_to_grid(column: str, bounds: Column, num_cells: int) -> Column:
        normalized = F.try_divide(
            F.col(column) - bounds["low"], bounds["high"] - bounds["low"]
        )
        return F.coalesce(normalized * num_cells, F.lit(0.0))

    u, v = F.col("u"), F.col("v")
    integer_centre = F.struct(F.round(u).alias("cx"), F.round(v).alias("cy"))
    offset_centre = F.struct(
        (F.floor(u) + 0.5).alias("cx"), (F.floor(v) + 0.5).alias("cy")
    )

    def squared_distance(centre: Column) -> Column:
        dx, dy = u - centre["cx"], v - centre["cy"]
        return dx * dx + 3 * dy * dy

    nearest = F.when(
        squared_distance(integer_centre) < squared_distance(offset_centre),
        integer_centre,
    ).otherwise(offset_centre)
    return (
        with_computed_columns(points, extent=extent)
        .select(
            scale_to_grid(x, F.col("extent.x"), grid_size).alias("u"),
            scale_to_grid(y, F.col("extent.y"), int(grid_size / math.sqrt(3))).alias(
                "v"
            ),
        )
        .groupBy(nearest["cx"].alias("cx"), nearest["cy"].alias("cy"))
        .agg(F.count("*").alias("n"))
    )


def _has_valid_coordinates() -> Column:
    in_bounds = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.coalesce(in_bounds, F.lit(False))


def airport_points(
    airports: DataFrame, labels: tuple[str, ...] = ("id", "name")
) -> DataFrame:
    """Select airport ``labels`` and coordinates, with ``on_map`` false for invalid coordinates."""
    return airports.select(
        *labels, "latitude", "longitude", _has_valid_coordinates().alias("on_map")
    )


def airport_map_grid(airports: DataFrame) -> DataFrame:
    """Count airports per one-degree cell. Latitude 90 and longitude 180 fall in the last cells."""
    return (
        airports.filter(_has_valid_coordinates())
        .groupBy(
            F.least(F.floor("latitude"), F.lit(89)).cast("int").alias("lat_cell"),
            F.least(F.floor("longitude"), F.lit(179)).cast("int").alias("lon_cell"),
        )
        .agg(F.count("*").alias("airports"))
    )


def rank_countries_by_min_elevation(airports: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` raw country names by minimum airport elevation, in feet and metres."""
    return (
        airports.filter(F.col("altitude").isNotNull())
        .groupBy("country")
        .agg(F.min("altitude").alias("min_ft"))
        .withColumn("min_m", F.round(F.col("min_ft") * METRES_PER_FOOT, 2))
        .orderBy(F.desc("min_ft"), F.asc_nulls_last("country"))
        .limit(k)
    )


def with_country_key(
    df: DataFrame, column: str = "country", rules: Rules = NAME_RULES
) -> DataFrame:
    """Add ``country_key``, the normalized country name used as the join key between sources."""
    return with_computed_columns(df, country_key=country_key(F.col(column), rules))


def with_continent(countries: DataFrame, rules: Rules = CONTINENT_RULES) -> DataFrame:
    """Add ``continent``, derived from each country's ``region``."""
    return countries.withColumn("continent", continent(F.col("region"), rules))


def count_country_spellings(**sources: DataFrame) -> DataFrame:
    """Count rows per source and raw country name: source, country, country_key, n."""
    raw_names = union_all(
        df.select(F.lit(source).alias("source"), "country")
        for source, df in sources.items()
    )
    counts = raw_names.groupBy("source", "country").agg(F.count("*").alias("n"))
    return with_country_key(counts).select("source", "country", "country_key", "n")


def _with_airport_count(
    countries: DataFrame, airports: DataFrame, if_none: int
) -> DataFrame:
    counts = (
        count_country_spellings(airports=airports)
        .groupBy("country_key")
        .agg(F.sum("n").alias("airports"))
    )
    return (
        with_country_key(countries)
        .join(counts, "country_key", "left")
        .fillna(if_none, subset=["airports"])
    )


def airports_vs_area(
    countries: DataFrame, airports: DataFrame, if_none: int = 0
) -> DataFrame:
    """Count airports per normalized country name and area, smallest area first.

    A country without airports defaults to ``if_none``; 1 keeps it visible on a logarithmic axis.
    """
    return (
        _with_airport_count(countries, airports, if_none)
        .groupBy(F.col("country_key").alias("country"), "area")
        .agg(F.sum("airports").alias("airports"))
        .orderBy(F.asc_nulls_first("area"), "country")
    )


def airports_per_continent(
    countries: DataFrame, airports: DataFrame, if_none: int = 0
) -> DataFrame:
    """Count airports per continent. A country without airports contributes ``if_none``."""
    return (
        _with_airport_count(with_continent(countries), airports, if_none)
        .groupBy("continent")
        .agg(F.sum("airports").alias("airports"))
        .orderBy(F.desc_nulls_last("continent"))
    )


def find_unmatched_countries(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the country keys for which joining the two sources drops or duplicates rows."""

    def count_source_rows(source: str) -> Column:
        return F.sum(F.when(F.col("source") == source, F.col("n")).otherwise(0))

    problem = (
        F.when(F.col("country_rows") == 0, "no_country")
        .when(F.col("country_rows") > 1, "ambiguous")
        .when(F.col("airport_rows") == 0, "no_airport")
    )
    return (
        count_country_spellings(countries=countries, airports=airports)
        .groupBy("country_key")
        .agg(
            count_source_rows("countries").alias("country_rows"),
            count_source_rows("airports").alias("airport_rows"),
        )
        .select("country_key", problem.alias("problem"), "country_rows", "airport_rows")
        .filter(F.col("problem").isNotNull())
    )
