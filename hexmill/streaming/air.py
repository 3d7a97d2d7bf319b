"""Streaming jobs for incoming air-quality readings.

Readings can arrive days late, so no watermark could safely evict a window. Instead, each batch is
aggregated with the batch operators and merged into a stored table. ``stations`` is a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions.time import utc_date
from hexmill.operators import air
from hexmill.sources import schemas
from hexmill.sources.store import Commit
from hexmill.sources.streams import record_stream
from hexmill.streaming.runner import TriggerConfig, RunReport, run_transactional_stream


def _read_sensor_directory(spark: SparkSession, stations: str) -> DataFrame:
    return air.build_sensor_directory(
        spark.read.schema(schemas.AIR_LOCATIONS).parquet(stations)
    )


def hourly_peaks(
    spark: SparkSession,
    readings: str,
    stations: str,
    output: str,
    parameter: str = "pm10",
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Maintain the ``hourly_peak`` table: each city's maximum value per UTC hour."""
    sensors_df = _read_sensor_directory(spark, stations)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        peaks_df = air.hourly_peak(batch_df, sensors_df, parameter)
        commit.merge(
            "hourly_peak", peaks_df, air.highest_peaks, utc_date(F.col("hour"))
        )

    readings_df = record_stream(
        spark, readings, schemas.AIR_READINGS, file_format, pace.files_per_batch
    )
    filtered_df = readings_df.filter(F.col("parameter") == parameter)
    projected_df = filtered_df.select("sensors_id", "parameter", "datetime", "value")
    return run_transactional_stream(projected_df, process_batch, output, pace)


def cities_below_peak(
    spark: SparkSession,
    readings: str,
    stations: str,
    output: str,
    country: str,
    city_text: str,
    parameter: str = "pm25",
    file_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> RunReport:
    """Maintain ``below_peak``: a country's cities whose mean is below the reference cities' peak.

    The result is recomputed from ``city_totals`` after each batch, so past readings are not needed.
    """
    sensors_df = _read_sensor_directory(spark, stations)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        totals_df = air.city_totals(batch_df, sensors_df, country, city_text, parameter)
        commit.merge("city_totals", totals_df, air.add_city_totals)
        below_peak_df = air.filter_totals_below_peak(
            commit.read("city_totals"), country, city_text
        )
        commit.replace(below_peak=below_peak_df.orderBy(F.desc("avg_value"), "city"))

    readings_df = record_stream(
        spark, readings, schemas.AIR_READINGS, file_format, pace.files_per_batch
    )
    filtered_df = readings_df.filter(F.col("parameter") == parameter)
    return run_transactional_stream(
        filtered_df.select("sensors_id", "parameter", "value"),
        process_batch,
        output,
        pace,
    )
