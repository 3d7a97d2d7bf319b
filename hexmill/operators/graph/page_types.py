"""Predict a page's type from the words in its name and the types of its neighbours.

Each feature votes for the types it co-occurs with among labelled pages, weighted by the log of
their smoothed probability. Training is therefore one count and scoring one join. Pages are split
into folds, and each page is scored with counts that exclude every label in its fold, both as a
training label and as a neighbour feature. A page's own label cannot leak into its prediction, so
accuracy on the labelled pages is held-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmill.operators.common import skew_join, union_all
from hexmill.operators.graph.model import Graph
from hexmill.runtime import materialize

# Pseudocount added to each feature's total when estimating type probabilities.
_SMOOTHING = 3
# A feature votes only for types above this probability, which limits it to fewer than ten.
_MIN_SHARE = 0.1
# Neighbour features tend to be correlated, so a word is weighted as this many neighbours.
_WORD_WEIGHT = 3
# Votes are scaled to fixed-point integers, so their sum doesn't depend on summation order.
_VOTE_SCALE = 1_000


def predict_page_types(graph: Graph, num_folds: int = 5) -> DataFrame:
    """Return the actual and predicted type of every page: id, page_type, predicted_type."""
    pages = graph.vertices.select("id", "page_type")
    features = materialize(_extract_features(graph, num_folds)).withColumn(
        "fold", _assign_fold("id", num_folds)
    )
    votes = materialize(
        _fit_feature_votes(features.join(pages.dropna(), "id"), num_folds)
    )
    top_candidates = (
        skew_join(features, votes, ["fold", "clue"])
        .groupBy("id", "candidate")
        .agg(F.sum(F.col("weight") * F.col("vote")).alias("score"))
        .groupBy("id")
        .agg(F.min(F.struct(-F.col("score"), "candidate"))["candidate"].alias("winner"))
    )
    predicted_type = F.coalesce("winner", _leave_one_out_majority_type(pages)).alias(
        "predicted_type"
    )
    return pages.join(top_candidates, "id", "left").select(
        "id", "page_type", predicted_type
    )


def _assign_fold(id_col: str, num_folds: int) -> Column:
    return F.pmod(F.hash(id_col), F.lit(num_folds))


def _extract_features(graph: Graph, num_folds: int) -> DataFrame:
    """Return each page's features with count, weight and, for neighbours, the neighbour's fold."""
    labelled_vertices = graph.vertices.filter(F.col("page_type").isNotNull()).select(
        F.col("id").alias("dst"),
        F.concat(F.lit("contact: "), "page_type").alias("clue"),
    )
    neighbour_features = (
        skew_join(graph.contacts, labelled_vertices, ["dst"])
        .groupBy(
            F.col("src").alias("id"),
            "clue",
            _assign_fold("dst", num_folds).alias("contact_fold"),
        )
        .agg(F.count("*").alias("seen"), F.count("*").alias("weight"))
    )
    words = F.regexp_extract_all(F.lower("page_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    name_features = graph.vertices.select(
        "id",
        F.explode(F.array_distinct(words)).alias("clue"),
        F.lit(1).alias("seen"),
        F.lit(_WORD_WEIGHT).alias("weight"),
    )
    return union_all([neighbour_features, name_features])


def _fit_feature_votes(labelled_features: DataFrame, num_folds: int) -> DataFrame:
    """Fit each fold's feature votes on the other folds: fold, clue, candidate, vote."""
    other_folds = F.array_except(
        F.lit(list(range(num_folds))), F.array("fold", "contact_fold")
    )
    counts = (
        labelled_features.groupBy("clue", "page_type", "fold", "contact_fold")
        .agg(F.sum("seen").alias("seen"))
        .withColumn("fold", F.explode(other_folds))
        .groupBy("fold", "clue", F.col("page_type").alias("candidate"))
        .agg(F.sum("seen").alias("seen"))
    )
    probability = F.col("seen") / (
        F.sum("seen").over(Window.partitionBy("fold", "clue")) + _SMOOTHING
    )
    vote = F.floor(_VOTE_SCALE * F.log(probability / _MIN_SHARE))
    return counts.select("fold", "clue", "candidate", vote.alias("vote")).filter(
        F.col("vote") > 0
    )


def _leave_one_out_majority_type(pages: DataFrame) -> Column:
    """Return the fallback for a page with no votes: the majority class, excluding its own label."""
    counts = pages.dropna().groupBy("page_type").count()
    candidates = []
    for page_type, count in counts.orderBy(F.desc("count"), "page_type").take(2):
        count_excluding_self = count - F.col("page_type").eqNullSafe(page_type).cast(
            "bigint"
        )
        candidate = F.struct(
            (-count_excluding_self).alias("rank"), F.lit(page_type).alias("name")
        )
        candidates.append(F.when(count_excluding_self > 0, candidate))
    return F.array_min(F.array(*candidates))["name"] if candidates else F.lit(None)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row: labelled page count, held-out accuracy and majority-class baseline."""
    counts_by_type = (
        predictions.filter(F.col("page_type").isNotNull())
        .groupBy("page_type")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("predicted_type") == F.col("page_type")).alias("right"),
        )
    )
    labelled_count = F.sum("pages")
    return counts_by_type.agg(
        F.coalesce(labelled_count, F.lit(0)).alias("labelled_pages"),
        (F.sum("right") / labelled_count).alias("accuracy"),
        (F.max("pages") / labelled_count).alias("commonest_share"),
    )
