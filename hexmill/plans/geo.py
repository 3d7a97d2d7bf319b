"""Batch jobs over the country and airport files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hexmill.operators import geo
from hexmill.runtime import materialize
from hexmill.sources.files import read_airports, read_countries, read_national_airports
from hexmill.sources.store import Store


def load_countries(spark: SparkSession, countries: str, output: str) -> Store:
    """Load the country file into the typed table ``countries``."""
    store = Store(spark, output)
    store.replace(countries=geo.cast_rates(read_countries(spark, countries)))
    return store


def report(
    spark: SparkSession,
    countries: str,
    airports: str,
    output: str,
    national_airports: str | None = None,
) -> Store:
    """Report on GDP extremes and on airports by position, altitude, area and continent.

    The airport files are parsed once. Positions from national airport files, if provided, are
    written to a separate table.
    """
    countries_df = read_countries(spark, countries)
    airport_columns = ("id", "name", "country", "latitude", "longitude", "altitude")
    airports_df = materialize(read_airports(spark, airports).select(*airport_columns))
    extremes = geo.gdp_extremes(countries_df)
    reports = {
        "gdp_extremes": extremes,
        "rate_cells": geo.hexbin(extremes, "birthrate", "deathrate"),
        "positions": geo.airport_points(airports_df),
        "altitudes": geo.rank_countries_by_min_elevation(airports_df),
        "airports_by_area": geo.airports_vs_area(countries_df, airports_df),
        "airports_by_continent": geo.airports_per_continent(countries_df, airports_df),
        "unmatched_countries": geo.find_unmatched_countries(countries_df, airports_df),
    }
    if national_airports is not None:
        national_df = read_national_airports(spark, national_airports)
        reports["national_positions"] = geo.airport_points(
            national_df, ("iata_code", "airport")
        )
    store = Store(spark, output)
    store.replace(**reports)
    return store
