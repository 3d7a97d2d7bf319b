"""Test degrees for a power law, using the two tests of Clauset, Shalizi and Newman (2009).

Everything is computed from the degree frequencies. Synthetic bootstrap networks are also sampled
as frequencies, so their cost scales with the number of distinct degrees rather than the number of
vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hexmill.operators.common import union_all
from hexmill.operators.graph.degrees import fit_power_law, fit_power_law_by_group
from hexmill.operators.graph.tail_models import (
    POWER_LAW,
    WITH_CUTOFF,
    fit_log_probabilities,
)
from hexmill.runtime import run_concurrently, materialize

# Poisson sampling uses the normal approximation for means at or above this threshold.
_NORMAL_APPROX_THRESHOLD = 30

_REPORT_SCHEMA = (
    "test string, statistic double, p_value double, outcome string, "
    "k_min bigint, n_tail bigint, alpha double, is_scale_free boolean"
)


def scale_free_test(
    frequencies: DataFrame,
    replicates: int = 500,
    significance: float = 0.1,
    min_tail: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Return one row per test of the best-fitting power law, with the fit and the overall result.

    'goodness_of_fit' reports the fit's distance and the fraction of bootstrap networks at least as
    far from their own fit. 'tail_span' reports the orders of magnitude that the tail covers; below
    one, almost any curve fits. Each 'versus_*' row reports the log-likelihood ratio against an
    alternative distribution, positive if it favours the power law. ``is_scale_free`` is true if
    the power law is plausible over a wide tail and no alternative is significantly better. With
    fewer than ``min_tail`` vertices of positive degree, the result is a single 'undecided' row
    with a null ``is_scale_free``.
    """
    spark = frequencies.sparkSession
    frequencies = materialize(frequencies.filter(F.col("degree") > 0))
    fit = fit_power_law(frequencies, min_tail).first()
    if fit is None:
        return spark.createDataFrame(
            [("goodness_of_fit", None, None, "undecided", *[None] * 4)], _REPORT_SCHEMA
        )
    num_vertices, max_degree = frequencies.agg(F.sum("n"), F.max("degree")).first()
    fit_p_value, comparisons = run_concurrently(
        spark,
        lambda: _bootstrap_p_value(frequencies, fit, replicates, min_tail, seed),
        lambda: _compare_alternative_models(
            frequencies, fit, largest=max(num_vertices, 2 * max_degree)
        ),
    )

    tail_span = math.log10(max_degree / fit.k_min)
    is_plausible = fit_p_value >= significance
    tests = [
        (
            "goodness_of_fit",
            fit.distance,
            fit_p_value,
            "plausible" if is_plausible else "rejected",
        ),
        ("tail_span", tail_span, None, "narrow" if tail_span < 1 else "wide"),
    ]
    for alternative, log_ratio, p_value in comparisons:
        preference = "power_law_better" if log_ratio > 0 else "rival_better"
        outcome = preference if p_value < significance else "undecided"
        tests.append((f"versus_{alternative}", log_ratio, p_value, outcome))
    is_scale_free = not any(
        outcome in ("rejected", "narrow", "rival_better") for *_, outcome in tests
    )
    rows = [(*test, fit.k_min, fit.n_tail, fit.alpha, is_scale_free) for test in tests]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def _deterministic_uniform(*seed_cols: Column) -> Column:
    """Hash the columns to a uniform value in (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seed_cols), 12) + 0.5) / 2**52


def _sample_poisson(mean: Column, seed: Column) -> Column:
    def add_arrival(acc: Column, index: Column) -> Column:
        elapsed = acc["clock"] - F.log(_deterministic_uniform(seed, index))
        return F.struct(
            elapsed.alias("clock"), (acc["n"] + (elapsed < mean).cast("int")).alias("n")
        )

    initial = F.struct(F.lit(0.0).alias("clock"), F.lit(0).alias("n"))
    arrivals = F.aggregate(
        F.sequence(F.lit(0), F.ceil(mean + 6 * F.sqrt(mean) + 6)), initial, add_arrival
    )
    radius = F.sqrt(-2 * F.log(_deterministic_uniform(seed)))
    angle_fraction = _deterministic_uniform(seed, F.lit(1))
    normal_sample = mean + F.sqrt(mean) * radius * F.cos(math.tau * angle_fraction)
    return F.when(mean < _NORMAL_APPROX_THRESHOLD, arrivals["n"]).otherwise(
        F.floor(normal_sample + 0.5)
    )


def _synthetic_frequencies(
    frequencies: DataFrame, fit: Row, replicates: int, seed: int
) -> DataFrame:
    """Sample degree frequencies from the observed data below ``k_min`` and the fit in the tail."""
    spark = frequencies.sparkSession
    degree = F.col("degree")
    # Sample a count per degree below `threshold`; sample the few remaining vertices individually.
    threshold = fit.k_min + math.ceil(
        fit.k_min * (fit.n_tail / fit.k_min) ** (1 / fit.alpha)
    )

    def expected_at_least(min_degree: Column) -> Column:
        return fit.n_tail * F.pow((min_degree - 0.5) / (fit.k_min - 0.5), 1 - fit.alpha)

    expected = expected_at_least(degree) - F.when(
        degree < threshold, expected_at_least(degree + 1)
    ).otherwise(0)
    fitted = (
        spark.range(fit.k_min, threshold + 1).toDF("degree").withColumn("n", expected)
    )
    row_seed = F.xxhash64(F.lit(seed), "replicate", degree)
    sampled = materialize(
        union_all([frequencies.filter(degree < fit.k_min), fitted])
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn("n", _sample_poisson(F.col("n"), row_seed))
    ).filter(F.col("n") > 0)

    outlier_degree = F.rint(
        (threshold - 0.5)
        * F.pow(_deterministic_uniform(row_seed, F.col("vertex")), 1 / (1 - fit.alpha))
    )
    outliers = (
        sampled.filter(degree == threshold)
        .withColumn("vertex", F.explode(F.sequence(F.lit(1), "n")))
        .groupBy("replicate", outlier_degree.alias("degree"))
        .agg(F.count("*").alias("n"))
    )
    return union_all([sampled.filter(degree < threshold), outliers])


def _bootstrap_p_value(
    frequencies: DataFrame, fit: Row, replicates: int, min_tail: int, seed: int
) -> float:
    """Return the fraction of replicates whose best-fit distance is at least the observed one."""
    synthetic = _synthetic_frequencies(frequencies, fit, replicates, seed)
    is_as_extreme = (F.col("distance") >= fit.distance).cast("int")
    return (
        fit_power_law_by_group(synthetic, "replicate", min_tail)
        .agg(F.avg(is_as_extreme))
        .first()[0]
        or 0.0
    )


def _compare_alternative_models(
    frequencies: DataFrame, fit: Row, largest: int
) -> list[tuple[str, float, float]]:
    """Return the power law's log-likelihood ratio and p-value against each alternative model.

    Uses Vuong's test, except for the cutoff model, which nests the power law and needs Wilks's.
    """
    tail = frequencies.filter(F.col("degree") >= fit.k_min)
    name = F.col("name")
    n = F.col("n")
    log_probs = materialize(fit_log_probabilities(tail, fit.k_min, fit.alpha, largest))
    baseline = log_probs.filter(name == POWER_LAW).select(
        "degree", F.col("chance").alias("own_chance")
    )
    log_prob_diff = F.col("own_chance") - F.col("chance")
    log_ratio = F.sum(n * log_prob_diff)
    variance = F.sum(n * log_prob_diff * log_prob_diff) - log_ratio * log_ratio / F.sum(
        n
    )
    score = (
        F.when(name == WITH_CUTOFF, F.sqrt(F.abs(log_ratio)))
        .when(variance > 1e-6, F.abs(log_ratio) / F.sqrt(2 * variance))
        .otherwise(0)
    )
    comparisons = (
        log_probs.filter(name != POWER_LAW)
        .join(baseline, "degree")
        .groupBy(name)
        .agg(log_ratio, score)
    )
    return sorted(
        (model, log_ratio, math.erfc(score))
        for model, log_ratio, score in comparisons.collect()
    )
