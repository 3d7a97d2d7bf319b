"""Train a bot classifier, using crawlers that identify themselves as positive labels.

The model is a logistic regression on per-client behavioural features. Neither the user agent nor
the IP address is a feature, so it also scores crawlers that spoof a browser user agent.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexmill.functions.weblog import CRAWLER_NAMES, names_crawler, requested_extension
from hexmill.operators.common import with_computed_columns
from hexmill.operators.weblog import valid_requests
from hexmill.runtime import run_concurrently

# Static assets that a browser fetches automatically to render a page.
_ASSET_EXTENSIONS = ("css", "js", "ico", "svg", "woff", "woff2")

# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
_WEIGHT_DECIMALS = 4


def _build_request_features() -> dict[str, Column]:
    """Return boolean request features whose rates differ between crawlers and humans."""
    path, status = F.col("path"), F.col("status")
    return {
        "no_referrer": F.coalesce(F.col("referrer"), F.lit("-")).isin("-", ""),
        "head_request": F.col("method") == "HEAD",
        "writing_request": ~F.col("method").isin("GET", "HEAD"),
        "crawler_file": path.startswith("/robots.txt") | path.contains("sitemap"),
        "page_asset": requested_extension(path, _ASSET_EXTENSIONS).isNotNull(),
        "graphic": requested_extension(path).isNotNull(),
        "query_string": path.contains("?"),
        "client_error": status.between(400, 499),
        "not_modified": status == 304,
        "at_night": F.col("hour") < 6,
    }


def build_client_features(
    logs: DataFrame, crawler_names: Sequence[str] = CRAWLER_NAMES
) -> DataFrame:
    """Return one row per client: ip, requests, named_bot, first_seen and a ``features`` struct.

    Feature rates are smoothed towards 0 for clients with few requests, where they are unreliable.
    """
    request_features = _build_request_features()
    requests = with_computed_columns(valid_requests(logs), path=F.col("path"))
    flags = with_computed_columns(
        requests, named=names_crawler(F.col("line"), crawler_names), **request_features
    )
    count = F.count("*")
    seconds_active = F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))
    features = F.struct(
        *((F.count_if(name) / (count + 2)).alias(name) for name in request_features),
        (count / (count + 2)).alias("evidence"),
        F.log(count).alias("volume"),
        F.log1p(seconds_active / count).alias("pause"),
    )
    return flags.groupBy("ip").agg(
        count.alias("requests"),
        F.bool_or("named").alias("named_bot"),
        F.min("ts").alias("first_seen"),
        features.alias("features"),
    )


@dataclass(frozen=True)
class BotModel:
    """A logistic regression model, stored as weights by feature name and an intercept."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(cls, clients: DataFrame) -> BotModel:
        """Fit on :func:`build_client_features` output. Single-class data gives a constant score."""
        client_count, bot_count = clients.agg(
            F.count("*"), F.count_if("named_bot")
        ).first()
        if bot_count in (0, client_count):
            return cls({}, math.log((bot_count + 1) / (client_count - bot_count + 1)))
        feature_names = clients.schema["features"].dataType.names
        training_df = clients.select(
            F.col("named_bot").cast("double").alias("label"),
            array_to_vector(F.array("features.*")).alias("features"),
        )
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            dict(zip(feature_names, weights)), round(model.intercept, _WEIGHT_DECIMALS)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> BotModel:
        terms = dict(table.select("term", "weight").collect())
        intercept = terms.pop("intercept")
        return cls(terms, intercept)

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = {"intercept": self.intercept, **self.weights}
        weight_map = F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
        return spark.range(1, numPartitions=1).select(
            F.explode(weight_map).alias("term", "weight")
        )

    def score(self) -> Column:
        """Return the bot probability for rows of :func:`build_client_features`."""
        terms = (
            F.col("features")[name] * weight
            for name, weight in sorted(self.weights.items())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def score_clients(clients: DataFrame, score: Column) -> DataFrame:
    return clients.select("ip", "requests", "named_bot", score.alias("score"))


def compute_out_of_fold_scores(clients: DataFrame, num_folds: int = 3) -> DataFrame:
    """Score every client with a model trained on the other folds: ip, requests, named_bot, score.

    ``clients`` is read once per fold. Folds are assigned by hashing behavioural columns, so scores
    don't change when IP addresses are pseudonymized.
    """
    fold = F.pmod(F.xxhash64("first_seen", "requests"), F.lit(num_folds))
    fit_tasks = (
        partial(BotModel.fit, clients.filter(fold != held_out))
        for held_out in range(num_folds)
    )
    models = run_concurrently(clients.sparkSession, *fit_tasks)
    scores = F.array(*(model.score() for model in models))
    return score_clients(clients, F.get(scores, fold.cast("int")))


def evaluate_scores(scores: DataFrame, num_bins: int = 10_000) -> DataFrame:
    """Return one row of classification metrics, using ``named_bot`` as the label.

    ``auc`` is the probability that a self-identified bot outscores another client, with scores
    bucketed into ``num_bins`` bins. ``precision`` and ``recall`` treat a score >= 0.5 as a bot.
    """
    bots, others = F.col("bots"), F.col("others")
    bin_counts = scores.groupBy(F.floor(F.col("score") * num_bins).alias("step")).agg(
        F.count_if("named_bot").alias("bots"),
        F.count_if(~F.col("named_bot")).alias("others"),
    )
    negatives_below = F.sum(others).over(Window.orderBy("step")) - others / 2
    predicted_bot = (F.col("step") >= num_bins / 2).cast("int")
    true_positives = F.sum(predicted_bot * bots)
    return bin_counts.withColumn("beaten", negatives_below).agg(
        F.sum(bots + others).alias("clients"),
        F.sum(bots).alias("named_bots"),
        F.try_divide(
            F.try_divide(F.sum(bots * F.col("beaten")), F.sum(bots)), F.sum(others)
        ).alias("auc"),
        F.try_divide(true_positives, F.sum(predicted_bot * (bots + others))).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum(bots)).alias("recall"),
    )
