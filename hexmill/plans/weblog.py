"""Batch jobs over access logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.functions import weblog as find
from hexmill.operators import bots, weblog
from hexmill.operators.common import union_all
from hexmill.operators.geolocation import geolocate_clients
from hexmill.runtime import run_concurrently, materialize
from hexmill.sources import schemas
from hexmill.sources.files import read_log_lines
from hexmill.sources.store import Store

log = logging.getLogger(__name__)


def report(
    spark: SparkSession, logs: str, ip_ranges: str, output: str, site: str
) -> Store:
    """Report on domains, file types, statuses, platforms, bots and client locations.

    The log is scanned twice regardless of the number of reports: once to extract mentions from raw
    lines, and once to parse requests. Invalid lines are counted in ``rejected_lines`` and excluded
    only from ``statuses``.
    """
    lines = read_log_lines(spark, logs)
    line = F.col("value")
    extractors = {
        "domain": find.extract_external_domains(line, site),
        "extension": find.mentioned_extensions(line),
        "platform": find.platforms(line),
        "address": find.addresses(line),
        "crawler": weblog.crawler_mention(),
    }
    group_keys = {name: F.col(name) for name in ("day", "hour", "status")}
    mentions, request_counts = run_concurrently(
        spark,
        lambda: materialize(weblog.count_mentions(lines, **extractors)),
        lambda: materialize(weblog.count_requests(lines, **group_keys)),
    )
    by_agent = weblog.bot_share(mentions, "crawler").withColumn(
        "method", F.lit("agent")
    )
    by_volume = weblog.bot_share(mentions, "address", weblog.BUSY_LIMIT).withColumn(
        "method", F.lit("volume")
    )
    addresses = mentions.filter(F.col("kind") == "address").select(
        F.col("item").alias("ip")
    )

    store = Store(spark, output)
    store.replace(
        domains=weblog.top_mentions(mentions, "domain"),
        extensions=weblog.top_mentions(mentions, "extension"),
        platforms=weblog.with_shares(weblog.top_mentions(mentions, "platform")),
        statuses=weblog.get_request_counts(request_counts),
        bots=by_agent.unionByName(by_volume),
        locations=geolocate_clients(
            addresses, spark.read.schema(schemas.IP_RANGES).parquet(ip_ranges)
        ),
        rejected_lines=weblog.get_reject_counts(request_counts),
    )
    return store


def load_requests(lines: DataFrame, output: str) -> Store:
    """Parse a log into the typed table ``requests``; invalid lines go to ``rejected_lines``."""
    store = Store(lines.sparkSession, output)
    columns_by_table = {
        "requests": ("line", *weblog.REQUEST_COLUMNS, "log_file"),
        "rejected_lines": ("line", "log_file"),
    }
    target_table = F.when(F.col("is_valid"), "requests").otherwise("rejected_lines")
    with store.commit() as commit:
        for table in columns_by_table:
            commit.clear(table)
        commit.split(weblog.parse_requests(lines), target_table, columns_by_table)
    return store


def sketch_clients(lines: DataFrame, output: str) -> Store:
    """Store daily HyperLogLog sketches and use them to estimate distinct clients.

    Each load is merged into the existing sketches for its dates, so ``distinct_clients`` covers all
    loads so far without rescanning their logs. ``lines`` must contain complete files. Reloading a
    file never double-counts, even after it has grown: its counts in ``loaded_files`` are upserted,
    and sketch unions are idempotent.
    """
    file_sketches = materialize(weblog.daily_client_sketches(lines, "log_file"))

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("date").agg(F.hll_union_agg("sketch").alias("sketch"))

    store = Store(lines.sparkSession, output)
    with store.commit() as commit:
        commit.upsert(
            "loaded_files", file_sketches.drop("sketch"), ["log_file", "date"]
        )
        commit.compact("loaded_files")
        commit.merge(
            "daily_sketches",
            file_sketches.select("date", "sketch"),
            merge_sketches,
            F.trunc("date", "month"),
        )
        summaries = union_all(map(commit.read, ("loaded_files", "daily_sketches")))
        commit.replace(distinct_clients=weblog.distinct_clients(summaries))
    return store


def train_bot_model(lines: DataFrame, output: str, folds: int = 3) -> Store:
    """Train a bot classifier on behavioural features and compute out-of-fold client scores.

    Writes ``scores``, their held-out metrics in ``quality``, and a ``model`` fitted to all clients.
    """
    spark = lines.sparkSession
    features = materialize(bots.build_client_features(lines))
    scores, model = run_concurrently(
        spark,
        lambda: bots.compute_out_of_fold_scores(features, folds),
        lambda: bots.BotModel.fit(features),
    )
    store = Store(spark, output)
    store.replace(
        scores=scores, quality=bots.evaluate_scores(scores), model=model.to_table(spark)
    )
    log.info(
        "Bot model on held-out clients: %s", store.read("quality").first().asDict()
    )
    return store


def score_bots(lines: DataFrame, model: str, output: str) -> Store:
    """Score the clients in a new log using the model from a training run's output directory."""
    spark = lines.sparkSession
    bot_model = bots.BotModel.from_table(Store(spark, model).read("model"))
    store = Store(spark, output)
    store.replace(
        scores=bots.score_clients(bots.build_client_features(lines), bot_model.score())
    )
    return store
