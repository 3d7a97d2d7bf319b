"""Air-quality analyses over sensor readings and a directory that maps sensors to cities.

Readings may be raw (string columns and a ``datetime``) or already typed. A reading counts once per
listing (directory row) of its sensor. The analyses use listing counts as weights to avoid join
fan-out, filter the directory before joining, and pre-aggregate before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmill.functions.countries import continent, country_key
from hexmill.functions.parsing import parse_double, parse_instant, parse_long
from hexmill.functions.time import HOUR, floor_time
from hexmill.operators.common import skew_join, union_all, with_computed_columns

READING_KEY = ("sensors_id", "parameter", "ts")
RAW_COLUMNS = ("raw_sensors_id", "raw_datetime", "raw_value")


def build_sensor_directory(stations: DataFrame) -> DataFrame:
    """Explode stations that have a city into one row per sensor: sensors_id, city, country."""
    return stations.filter(F.col("locality") != "NULL").select(
        F.explode("sensors.id").alias("sensors_id"),
        F.col("locality").alias("city"),
        F.col("country.name").alias("country"),
    )


def cast_readings(
    readings: DataFrame, fields: Sequence[str] = ("sensors_id", "ts", "value")
) -> DataFrame:
    """Parse any of ``fields`` that are not yet typed. Unparseable strings become null."""
    dtypes = dict(readings.dtypes)
    parsers = {
        "sensors_id": lambda: parse_long(F.col("sensors_id")),
        "ts": lambda: parse_instant(F.trim("datetime")),
        "value": lambda: parse_double(F.col("value")),
    }
    parsed = {
        name: parsers[name]()
        for name in fields
        if dtypes.get(name, "string") == "string"
    }
    return with_computed_columns(readings, **parsed) if parsed else readings


def validate_readings(raw_readings: DataFrame) -> DataFrame:
    """Cast readings and add ``is_valid``, keeping the input strings in ``raw_*`` for quarantine."""
    raw_cols = {name: F.col(name.removeprefix("raw_")) for name in RAW_COLUMNS}
    is_valid = F.lit(True)
    for name in (*READING_KEY, "value"):
        is_valid &= F.col(name).isNotNull()
    return cast_readings(raw_readings.withColumns(raw_cols)).withColumn(
        "is_valid", is_valid
    )


def enrich_readings(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Cast readings and left join each sensor listing's city and country (null if unmatched)."""
    joined = skew_join(cast_readings(readings), directory, ["sensors_id"], "left")
    return joined.select("sensors_id", "ts", "parameter", "value", "city", "country")


def _join_valid_readings(
    readings: DataFrame, listings: DataFrame, parameters: Sequence[str], *fields: str
) -> DataFrame:
    """Join readings of ``parameters`` to listings, dropping rows with null or invalid ``fields``.

    ``fields`` are parsed after the join, so only matching rows are parsed.
    """
    filtered = cast_readings(
        readings.filter(F.col("parameter").isin(*parameters)), ["sensors_id"]
    )
    return cast_readings(skew_join(filtered, listings, ["sensors_id"]), fields).dropna(
        subset=fields
    )


def _count_listings(directory: DataFrame, *place: str) -> DataFrame:
    return directory.groupBy("sensors_id", *place).agg(F.count("*").alias("listings"))


def city_peak(
    readings: DataFrame, directory: DataFrame, city_text: str, parameter: str = "pm25"
) -> DataFrame:
    """Return one row with the maximum value across cities whose name contains ``city_text``."""
    sensors = (
        directory.filter(F.col("city").contains(city_text))
        .select("sensors_id")
        .distinct()
    )
    return _join_valid_readings(readings, sensors, [parameter], "value").agg(
        F.max("value").alias("peak")
    )


def city_totals(
    readings: DataFrame,
    directory: DataFrame,
    country: str,
    city_text: str,
    parameter: str = "pm25",
) -> DataFrame:
    """Compute per-city aggregates for the peak comparison: country, city, n, total, low, high."""
    listings = directory.filter(
        (F.col("country") == country) | F.col("city").contains(city_text)
    )
    joined = _join_valid_readings(
        readings, _count_listings(listings, "country", "city"), [parameter], "value"
    )
    return joined.groupBy("country", "city").agg(
        F.sum("listings").alias("n"),
        F.sum(F.col("value") * F.col("listings")).alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def add_city_totals(totals: DataFrame) -> DataFrame:
    """Merge partial :func:`city_totals` aggregates from multiple batches of readings."""
    return totals.groupBy("country", "city").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def filter_totals_below_peak(
    totals: DataFrame, country: str, city_text: str
) -> DataFrame:
    """Filter :func:`city_totals` to cities whose mean is below the peak: city, n, avg_value, peak.

    The means and the peak derive from the same DataFrame, so Spark reuses the totals' shuffle
    exchange for the scalar subquery and scans the readings only once.
    """
    # Clamp the mean to [low, high] so floating-point error in the sum cannot put a city below the
    # peak when all of its values equal the peak.
    mean = F.greatest(F.least(F.col("total") / F.col("n"), "high"), "low")
    cities = with_computed_columns(
        totals,
        avg_value=F.when(F.col("country") == country, mean),
        peak=F.when(F.col("city").contains(city_text), F.col("high")),
    )
    with_peak = with_computed_columns(cities, peak=cities.agg(F.max("peak")).scalar())
    below_peak = with_peak.filter(F.col("avg_value") < F.col("peak"))
    return below_peak.select("city", "n", "avg_value", "peak")


def find_cities_below_peak(
    readings: DataFrame,
    directory: DataFrame,
    country: str,
    city_text: str,
    parameter: str = "pm25",
) -> DataFrame:
    """Return cities in ``country`` with a mean strictly below :func:`city_peak`, highest first."""
    totals = city_totals(readings, directory, country, city_text, parameter)
    below_peak = filter_totals_below_peak(totals, country, city_text)
    return below_peak.select("city", "avg_value").orderBy(F.desc("avg_value"), "city")


def hourly_peak(
    readings: DataFrame,
    directory: DataFrame,
    parameter: str = "pm10",
    city_text: str | None = None,
    by_city: bool = True,
) -> DataFrame:
    """Return the maximum value per UTC hour, by city or across all cities: [city,] hour, peak.

    If ``city_text`` is given, only cities whose name contains it are included.
    """
    if city_text is not None:
        directory = directory.filter(F.col("city").contains(city_text))
    group_cols = ["city"] if by_city else []
    sensors = directory.select("sensors_id", *group_cols).distinct()
    return (
        _join_valid_readings(readings, sensors, [parameter], "ts", "value")
        .groupBy(*group_cols, floor_time(F.col("ts"), HOUR).alias("hour"))
        .agg(F.max("value").alias("peak"))
    )


def highest_peaks(peaks: DataFrame) -> DataFrame:
    """Merge per-city :func:`hourly_peak` aggregates from multiple batches of readings."""
    return peaks.groupBy("city", "hour").agg(F.max("peak").alias("peak"))


def rank_cities(
    readings: DataFrame,
    directory: DataFrame,
    n: int = 10,
    parameter: str = "pm25",
    highest: bool = True,
    place: Sequence[str] = ("city",),
) -> DataFrame:
    """Rank ``place`` groups by the mean of their ``n`` highest or lowest readings, including ties.

    Readings are pre-aggregated by value, so a stuck sensor's repeats collapse to one row. The top
    ``n`` distinct values cover every qualifying reading, which lets Spark prune the rest before
    shuffling each group into its window partition.
    """
    joined = _join_valid_readings(
        readings, _count_listings(directory, *place), [parameter], "value"
    )
    value_counts = joined.groupBy(*place, "value").agg(
        F.sum("listings").alias("copies")
    )
    rank_window = Window.partitionBy(*place).orderBy(
        F.desc("value") if highest else F.asc("value")
    )
    weight = F.col("copies")
    return (
        value_counts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= n)
        .withColumn("better", F.sum(weight).over(rank_window) - weight)
        .filter(F.col("better") < n)
        .groupBy(*place)
        .agg(
            F.sum(weight).alias("n"),
            (F.sum(F.col("value") * weight) / F.sum(weight)).alias("avg_value"),
        )
        .orderBy(F.desc("avg_value"), *place)
    )


def filter_by_continent(
    directory: DataFrame, countries: DataFrame, name: str
) -> DataFrame:
    """Keep listings whose country maps to continent ``name`` in the ``countries`` lookup table."""
    country_keys = countries.filter(continent(F.col("region")) == name).select(
        country_key(F.col("country")).alias("country_key")
    )
    with_join_key = with_computed_columns(
        directory, country_key=country_key(F.col("country"))
    )
    return skew_join(with_join_key, country_keys, ["country_key"], "left_semi").drop(
        "country_key"
    )


def city_quantiles(
    readings: DataFrame,
    directory: DataFrame,
    parameters: Sequence[str] = ("pm25", "pm10"),
    percents: Sequence[int] = (50, 95),
    accuracy: int = 400,
) -> DataFrame:
    """Compute approximate quantiles per city and parameter.

    Returns city, parameter, n and one column per percentile (e.g. p50). Each estimate is an
    observed value with a rank error of at most ``n / accuracy``.
    """
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        _join_valid_readings(readings, directory, parameters, "value")
        .groupBy("city", "parameter")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "city",
            "parameter",
            "n",
            *(
                F.col("estimates")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def _with_listed_flag(per_sensor: DataFrame, directory: DataFrame) -> DataFrame:
    listed_sensors = directory.select(
        "sensors_id", F.lit(True).alias("listed")
    ).distinct()
    return per_sensor.join(listed_sensors, "sensors_id", "left")


def _sum_or_zero(count: Column | str) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def _sum_unmatched_readings() -> Column:
    return _sum_or_zero(F.when(F.col("listed").isNull(), F.col("readings")))


def summarize_ingestion(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row of reading counts: total, invalid timestamp or value, and no matching city."""
    is_invalid = F.col("ts").isNull() | F.col("value").isNull()
    per_sensor = (
        cast_readings(readings)
        .groupBy("sensors_id")
        .agg(F.count("*").alias("readings"), F.count_if(is_invalid).alias("unreadable"))
    )
    return _with_listed_flag(per_sensor, directory).agg(
        _sum_or_zero("readings").alias("readings"),
        _sum_or_zero("unreadable").alias("unreadable"),
        _sum_unmatched_readings().alias("no_city"),
    )


def audit_deliveries(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Count unparseable, negative, unmatched (no city) and duplicate readings per delivery."""
    has_key = (
        F.col("sensors_id").isNotNull()
        & F.col("parameter").isNotNull()
        & F.col("ts").isNotNull()
    )
    per_sensor = (
        cast_readings(readings)
        .groupBy("delivered_at", "sensors_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("value").isNull()).alias("bad_value"),
            F.count_if(F.col("value") < 0).alias("negative_value"),
            F.count_if(F.col("ts").isNull()).alias("bad_time"),
            F.count_if(has_key).alias("identified"),
        )
    )
    first_deliveries = (
        cast_readings(readings, ["sensors_id", "ts"])
        .filter(has_key)
        .groupBy(*READING_KEY)
        .agg(F.min("delivered_at").alias("delivered_at"))
        .select("delivered_at", F.lit(1).alias("first_sent"))
    )
    count_cols = ("readings", "bad_value", "negative_value", "bad_time")
    return (
        union_all([_with_listed_flag(per_sensor, directory), first_deliveries])
        .groupBy("delivered_at")
        .agg(
            *(_sum_or_zero(name).alias(name) for name in count_cols),
            _sum_unmatched_readings().alias("no_city"),
            (_sum_or_zero("identified") - _sum_or_zero("first_sent")).alias("repeats"),
        )
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by sensor, parameter and timestamp, keeping the latest delivery's max value."""
    return (
        readings.groupBy(*READING_KEY)
        .agg(F.max(F.struct("delivered_at", "value")).alias("latest"))
        .select(*READING_KEY, "latest.value", "latest.delivered_at")
    )
