"""Queries over the ``countries`` and ``airports`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexmill.operators import geo
from hexmill.sources.tables import read_table


def _read_geo_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name) for name in ("countries", "airports")
    }


def gdp_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth and death rates for the top 30 and bottom 30 countries by GDP."""
    return geo.gdp_extremes(read_table(spark, data_dir, "countries"))


def rate_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the richest and poorest countries in hexagonal bins of birth rate and death rate."""
    return geo.hexbin(gdp_extremes(spark, data_dir), "birthrate", "deathrate")


def highest_lowest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the highest minimum airport elevation."""
    return geo.rank_countries_by_min_elevation(read_table(spark, data_dir, "airports"))


def airport_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports per one-degree grid cell."""
    return geo.airport_map_grid(read_table(spark, data_dir, "airports"))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's country names with their normalized join keys and row counts."""
    return geo.count_country_spellings(**_read_geo_tables(spark, data_dir))


def continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each country's continent from its region."""
    countries = read_table(spark, data_dir, "countries")
    return geo.with_continent(countries.select("country", "region"))


def airports_vs_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's airport count and area."""
    return geo.airports_vs_area(**_read_geo_tables(spark, data_dir))


def airports_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports per continent."""
    return geo.airports_per_continent(**_read_geo_tables(spark, data_dir))


def airports_vs_area_from_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's airport count and area, with zero counts set to one for a log plot."""
    return geo.airports_vs_area(**_read_geo_tables(spark, data_dir), if_none=1)


def airports_per_continent_from_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports per continent, with a minimum of one per country to match the log plot."""
    return geo.airports_per_continent(**_read_geo_tables(spark, data_dir), if_none=1)


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched or ambiguous country keys that drop or duplicate rows in the airport join."""
    return geo.find_unmatched_countries(**_read_geo_tables(spark, data_dir))
