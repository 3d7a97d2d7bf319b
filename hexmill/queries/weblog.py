"""Queries over the ``access_log`` and ``ip_ranges`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexmill.operators import weblog
from hexmill.operators.common import repartition_small_input
from hexmill.operators.geolocation import geolocate_clients
from hexmill.plans import weblog as jobs
from hexmill.plans.overviews import loaded_rows
from hexmill.runtime import new_scratch_path
from hexmill.sources.tables import read_table

# Domain of the site that produced the access log.
SITE = "fernquill.example"


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "access_log"))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return both parsed requests and rejected lines."""
    store = jobs.load_requests(
        _read_access_log(spark, data_dir), new_scratch_path(spark, "requests")
    )
    return loaded_rows(store, "requests", "rejected_lines").drop("log_file")


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent external domains in the log."""
    return weblog.top_domains(_read_access_log(spark, data_dir), SITE)


def top_domains_of_all_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten external domains using all URLs per line, as the first can mask others."""
    return weblog.top_domains(_read_access_log(spark, data_dir), SITE, all_urls=True)


def top_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank image file types by occurrences anywhere in the log."""
    return weblog.top_extensions(_read_access_log(spark, data_dir))


def requested_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank image file types by request count."""
    return weblog.requested_file_types(_read_access_log(spark, data_dir))


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day of month, hour and response status."""
    return weblog.status_by_hour(_read_access_log(spark, data_dir))


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common client platforms and their shares."""
    return weblog.top_platforms(_read_access_log(spark, data_dir))


def bot_share_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of traffic from known crawler user agents."""
    return weblog.bot_share_by_agent(_read_access_log(spark, data_dir))


def bot_share_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of traffic from IP addresses seen more than 100 times."""
    return weblog.bot_share_by_volume(_read_access_log(spark, data_dir))


def bot_methods_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bot detection by user agent with detection by request volume."""
    return weblog.bot_methods_compared(_read_access_log(spark, data_dir))


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client's likelihood of being a bot using only behavioural features."""
    store = jobs.train_bot_model(
        _read_access_log(spark, data_dir), new_scratch_path(spark, "bots")
    )
    return store.read("scores")


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IPv4 addresses in the log."""
    return weblog.distinct_addresses(_read_access_log(spark, data_dir))


def located_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each IP address in the log that can be geolocated."""
    return geolocate_clients(
        distinct_addresses(spark, data_dir), read_table(spark, data_dir, "ip_ranges")
    )


def client_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients, requests and crawler requests per one-degree grid cell."""
    return weblog.client_map_grid(
        _read_access_log(spark, data_dir), read_table(spark, data_dir, "ip_ranges")
    )


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity timeout."""
    return weblog.sessionize_requests(_read_access_log(spark, data_dir))


def estimated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per day and overall from stored daily HyperLogLog sketches."""
    store = jobs.sketch_clients(
        _read_access_log(spark, data_dir), new_scratch_path(spark, "clients")
    )
    return store.read("distinct_clients")


def heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients that send more than 0.5 percent of all requests."""
    return weblog.heavy_hitter_clients(_read_access_log(spark, data_dir))
