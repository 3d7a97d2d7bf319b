"""Score toxicity using weak supervision.

1. Manual cues are combined with lexicons induced from any available labels (``toxicity_voters``).
2. A single pass counts the hits of each cue in each full text. A cue casts one vote if it repeats
   and another if its density is high, since one insult is decisive in a short text but not a book.
3. A label model (``label_model``) is fitted to the vote pattern counts across all documents.
4. Logistic regression is trained on the posterior labels, with cue counts and densities as features.

A score depends only on the text. No Python code runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.llm.corpus import (
    document_id,
    select_keyed_texts,
    materialize_lookup,
    select_texts,
    exclude_documents,
)
from hexmill.llm.label_model import LabelModel
from hexmill.llm.toxicity_voters import (
    MANUAL_CUES,
    Cue,
    induce_cues,
    matches_lexicon,
    extract_words,
)
from hexmill.operators.common import with_computed_columns
from hexmill.runtime import materialize

_WORDS_PER_DENSE_HIT = 200
_ROWS_PER_TRAINING_TASK = 50_000
# Label smoothing ensures that both classes are present and all weights stay finite.
_PROBABILITY_EPSILON = 1e-3


def _count_cue_hits(documents: DataFrame, cues: Sequence[Cue]) -> DataFrame:
    """Count the matches of each cue per row, returning (key, n_words, hits)."""
    words, stems = (
        frozenset().union(*(getattr(cue, attr) for cue in cues))
        for attr in ("words", "stems")
    )

    def count_hits(cue: Cue) -> Column:
        if cue.pattern:
            return F.regexp_count("text", F.lit(cue.pattern))
        return F.size(
            F.filter("found", lambda word: matches_lexicon(word, cue.words, cue.stems))
        )

    df = with_computed_columns(select_keyed_texts(documents), text=F.lower("text"))
    df = with_computed_columns(df, words=extract_words(F.col("text")))
    df = with_computed_columns(
        df, found=F.filter("words", lambda word: matches_lexicon(word, words, stems))
    )
    count_columns = F.size("words").alias("n_words"), F.array(
        *map(count_hits, cues)
    ).alias("hits")
    return df.select("key", *count_columns)


def _vote_bitmask(num_cues: int) -> Column:
    """Encode the votes as two bits per cue: whether it is dense and whether it repeats."""
    bitmask = F.lit(0).cast("long")
    for cue_index in range(num_cues):
        hits = F.col("hits")[cue_index].cast("long")
        is_dense = (hits > 0) & (hits * _WORDS_PER_DENSE_HIT >= F.col("n_words"))
        bitmask += F.shiftleft(
            is_dense.cast("long") + 2 * (hits > 1).cast("long"), 2 * cue_index
        )
    return bitmask


def _build_features(num_cues: int) -> list[Column]:
    """Build saturating count and density features, as hits beyond the first few add no signal."""
    features = []
    for cue_index in range(num_cues):
        hits = F.col("hits")[cue_index]
        density = hits / F.greatest("n_words", F.lit(1)) * _WORDS_PER_DENSE_HIT
        features += [
            F.tanh(value / 2) for value in (hits, density, (hits - 1) * density)
        ]
    return features


@dataclass(frozen=True)
class ToxicityModel:
    """The cues, the label model of their votes (two per cue, in order) and the linear classifier."""

    cues: Sequence[Cue]
    label_model: LabelModel
    weights: Sequence[float]
    bias: float

    def score_evidence(self, hits_df: DataFrame) -> DataFrame:
        """Score documents from precomputed cue hit counts, returning (key, score)."""
        margin = sum(map(mul, _build_features(len(self.cues)), self.weights), self.bias)
        return hits_df.select("key", (1 / (1 + F.exp(-margin))).alias("score"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents, returning (doc_id, score)."""
        return self.score_evidence(_count_cue_hits(documents, self.cues)).select(
            "key.doc_id", "score"
        )


def _seeds(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_df = labels.select(document_id(), F.col("toxic").cast("boolean")).dropna()
    deduped_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return materialize_lookup(
        deduped_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )


def _fit_classifier(
    examples_df: DataFrame, num_examples: int, num_cues: int
) -> tuple[list[float], float]:
    """Fit on soft labels by including each example in both classes, weighted by probability."""
    toxic_prob = _PROBABILITY_EPSILON + (1 - 2 * _PROBABILITY_EPSILON) * F.col("chance")
    weighted_labels = F.stack(
        F.lit(2), F.lit(1.0), toxic_prob, F.lit(0.0), 1 - toxic_prob
    ).alias("label", "weight")
    # Most documents match no cue, so deduplicate identical rows and sum their weights.
    weighted_df = examples_df.select(
        F.array(*_build_features(num_cues)).alias("features"), weighted_labels
    )
    deduped_df = materialize(
        weighted_df.groupBy("features", "label").agg(F.sum("weight").alias("weight"))
    )
    training_df = deduped_df.coalesce(num_examples // _ROWS_PER_TRAINING_TASK + 1)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / (num_examples + 1000),
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    )
    return model.coefficients.toArray().tolist(), model.intercept


def _fit(
    documents: DataFrame, labels: DataFrame, max_labels: int, max_examples: int
) -> tuple[ToxicityModel, DataFrame]:
    """Return the fitted model and the cue hit counts for all documents."""
    spark = documents.sparkSession
    seed_labels_df = _seeds(labels, max_labels)
    cues = [
        *MANUAL_CUES,
        *induce_cues(select_texts(documents).join(seed_labels_df, "doc_id")),
    ]
    hits_df = materialize(_count_cue_hits(documents, cues))
    votes_df = hits_df.select(
        "*", "key.doc_id", _vote_bitmask(len(cues)).alias("pattern")
    )
    votes_df = votes_df.join(seed_labels_df, "doc_id", "left").withColumn(
        "label", F.col("toxic").cast("double")
    )

    # There are at most 4 ** len(cues) patterns to collect, regardless of the number of documents.
    pattern_counts = (
        votes_df.groupBy("pattern", "label").count().toArrow().sort_by("pattern")
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    votes = patterns[:, None] >> np.arange(2 * len(cues)) & 1
    label_model = LabelModel.fit(votes, counts, known_labels)
    unique_patterns, indices = np.unique(patterns, return_index=True)
    posteriors = pa.table(
        {"pattern": unique_patterns, "posterior": label_model.posterior(votes[indices])}
    )

    num_docs = int(counts.sum())
    examples_df = (
        votes_df.filter(
            F.pmod(F.xxhash64("key"), F.lit(max(num_docs, 1))) < max_examples
        )
        .join(F.broadcast(spark.createDataFrame(posteriors)), "pattern")
        .select("n_words", "hits", F.coalesce("label", "posterior").alias("chance"))
    )
    # Add empty text as a non-toxic example, which also lets training succeed on empty input.
    empty_text_df = spark.range(1, numPartitions=1).select(
        F.lit(0), F.lit([0] * len(cues)), F.lit(0.0)
    )
    weights, bias = _fit_classifier(
        examples_df.union(empty_text_df), min(num_docs, max_examples), len(cues)
    )
    return ToxicityModel(cues, label_model, weights, bias), hits_df


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit a model on all documents and ``labels`` (doc_id, toxic), which may be sparse or empty.

    Lexicons are induced from at most ``max_labels`` labelled documents, and the classifier is
    fitted on up to roughly ``max_examples`` documents; both are sampled by hash. Label rows
    containing a null are ignored, and a document with conflicting labels is treated as toxic.
    """
    return _fit(documents, labels, max_labels, max_examples)[0]


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    max_examples: int = 200_000,
) -> DataFrame:
    """Fit as in :func:`fit_toxicity` and score each row in the same pass, returning (doc_id, score).

    Scores range from 0 to 1. Null text is scored as empty, null ids are preserved, and identical
    texts get the same score.
    """
    model, hits_df = _fit(documents, labels, max_labels, max_examples)
    return model.score_evidence(hits_df).select("key.doc_id", "score")


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    limit: float = 0.5,
    max_labels: int = 200_000,
    max_examples: int = 200_000,
) -> DataFrame:
    """Keep documents whose :func:`score_toxicity` is below ``limit``, preserving their schema."""
    model, hits_df = _fit(documents, labels, max_labels, max_examples)
    return exclude_documents(
        documents, model.score_evidence(hits_df).filter(F.col("score") >= limit)
    )
