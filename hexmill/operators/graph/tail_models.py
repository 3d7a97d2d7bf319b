"""Maximum-likelihood fits of heavy-tailed distributions to the tail of the degree frequencies.

With ``x = degree / k_min``, every model assigns a degree the unnormalized probability
``exp(-a * log(x) - b * bend(x))``. Models differ in the decay term ``bend`` and in which of a and
b are free parameters. The log-likelihood is concave, and its gradient and Hessian are sums over
the degrees, so one aggregation takes a Newton step for all models and tries several step sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmill.operators.common import union_all
from hexmill.operators.graph.model import NotConvergedError
from hexmill.runtime import materialize, materialize_with_metrics

POWER_LAW = "power_law"
WITH_CUTOFF = "power_law_with_cutoff"

# Fields: name, power of x in the decay term (0 means log(x) squared), fixed a (None if free).
_MODELS = (
    (POWER_LAW, None, None),
    (WITH_CUTOFF, 1.0, None),
    ("log_normal", 0.0, None),
    ("exponential", 1.0, 0.0),
    *(("stretched_exponential", step / 20, 1 - step / 20) for step in range(1, 20)),
)
_STEP_SIZES = (0.0, 1e-4, 1e-3, 0.01, 0.05, 0.2, 0.5, 1.0, 2.0, 5.0, 20.0, 100.0)
_SUPPORT_POINTS = 1_000
_MAX_EXPONENT = 300
_CONVERGENCE_TOLERANCE = 1e-3


def _build_likelihood_terms(tail: DataFrame, k_min: int, largest: int) -> DataFrame:
    """Build each model's terms for the observed degrees and a log-spaced grid up to ``largest``."""
    scale = F.pow(F.lit(largest / k_min), F.col("id") / _SUPPORT_POINTS)
    grid = tail.sparkSession.range(_SUPPORT_POINTS + 1, numPartitions=1)
    support = grid.select(
        F.round(k_min * scale).cast("long").alias("degree"), F.lit(0).alias("n")
    )
    degree = F.col("degree")
    power = F.col("power")
    degree_window = Window.orderBy("degree")
    next_degree = F.coalesce(F.lead(degree).over(degree_window), degree + 1)
    previous_degree = F.coalesce(F.lag(degree).over(degree_window), degree - 1)
    models = F.array(
        *(
            F.struct(*map(F.lit, (model_id, *model)))
            for model_id, model in enumerate(_MODELS)
        )
    ).cast("array<struct<model: int, name: string, power: double, fixed_a: double>>")
    log_x = F.log(degree / k_min)
    decay = (
        F.when(power > 0, F.expm1(power * log_x))
        .when(power == 0, log_x**2)
        .otherwise(0)
    )
    return (
        union_all([tail, support])
        .groupBy("degree")
        .agg(F.sum("n").alias("n"))
        .withColumn("width", (next_degree - previous_degree) / 2)
        .select("*", F.inline(models))
        .withColumns({"log_x": log_x, "bend": decay})
    )


def _with_exponents(terms: DataFrame, params: DataFrame) -> DataFrame:
    exponent = -F.col("a") * F.col("log_x") - F.col("b") * F.col("bend")
    return terms.join(F.broadcast(params), "model").withColumn("exponent", exponent)


def _select_best_with_newton_step(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each model's highest-likelihood candidate and compute its next Newton step."""
    u = F.col("log_x")
    v = F.col("bend")
    n = F.col("n")
    exponent = F.col("exponent")
    weight = F.col("width") * F.exp(F.least(exponent, F.lit(_MAX_EXPONENT)))

    def expected(term: Column) -> Column:
        return F.sum(weight * term) / F.sum(weight)

    grad_a, grad_b = (expected(term) - F.sum(n * term) / F.sum(n) for term in (u, v))
    var_u, cov_uv, var_v = (
        expected(p * q) - expected(p) * expected(q) for p, q in ((u, u), (u, v), (v, v))
    )
    joint_step_a = F.try_divide(
        grad_a * var_v - grad_b * cov_uv, var_u * var_v - cov_uv * cov_uv
    )
    joint_step_b = F.try_divide(
        grad_b * var_u - grad_a * cov_uv, var_u * var_v - cov_uv * cov_uv
    )
    # Keep b at 0, where the model reduces to a power law, while the step would make it negative.
    is_a_fixed = F.col("fixed_a").isNotNull()
    update_both = (F.col("b") > 0) | (joint_step_b > 0)
    step_a = (
        F.when(is_a_fixed, 0)
        .when(update_both, joint_step_a)
        .otherwise(F.try_divide(grad_a, var_u))
    )
    step_b = F.when(is_a_fixed, F.try_divide(grad_b, var_v)).when(
        update_both, joint_step_b
    )
    log_normalizer = F.log(F.sum(weight))
    scored = (
        _with_exponents(terms, candidates)
        .groupBy("model", "name", "fixed_a", "length", "earlier", "a", "b")
        .agg(
            (F.sum(n * exponent) - F.sum(n) * log_normalizer).alias("likelihood"),
            log_normalizer.alias("log_total"),
            F.coalesce(step_a, F.lit(0)).alias("step_a"),
            F.coalesce(step_b, F.lit(0)).alias("step_b"),
            F.max(exponent).alias("peak"),
        )
        .filter(F.col("peak") < _MAX_EXPONENT)
    )
    return (
        scored.groupBy("model")
        .agg(F.max_by(F.struct("*"), "likelihood").alias("best"))
        .select("best.*")
    )


def fit_log_probabilities(
    tail: DataFrame, k_min: int, alpha: float, largest: int, max_rounds: int = 60
) -> DataFrame:
    """Return log probabilities under the best fit of each model family: name, degree, n, chance.

    ``alpha`` is the initial estimate of the power-law exponent and ``largest`` is the maximum
    possible degree. Raises :class:`NotConvergedError` if a fit has not converged by ``max_rounds``.
    """
    terms = materialize(_build_likelihood_terms(tail, k_min, largest))
    n = F.col("n")
    initial_b = F.when(F.col("fixed_a").isNull(), 0).otherwise(
        F.sum(n) / (F.sum(n * F.col("bend")) + 1)
    )
    candidates = (
        terms.groupBy("model", "fixed_a")
        .agg(initial_b.alias("b"))
        .select(
            "model",
            F.coalesce("fixed_a", F.lit(alpha)).alias("a"),
            "b",
            F.lit(0).alias("length"),
            F.lit(float("-inf")).alias("earlier"),
        )
    )
    max_gain = F.max(F.col("likelihood") - F.col("earlier"))
    step_size = F.col("length")
    for _ in range(max_rounds):
        fits, metrics = materialize_with_metrics(
            _select_best_with_newton_step(terms, candidates), gain=max_gain
        )
        if metrics["gain"] < _CONVERGENCE_TOLERANCE:
            break
        candidates = fits.withColumn(
            "length", F.explode(F.lit(list(_STEP_SIZES)))
        ).select(
            "model",
            (F.col("a") + step_size * F.col("step_a")).alias("a"),
            F.greatest(F.col("b") + step_size * F.col("step_b"), F.lit(0)).alias("b"),
            step_size,
            F.col("likelihood").alias("earlier"),
        )
    else:
        raise NotConvergedError(
            f"The fits of the tail are unfinished after {max_rounds} rounds"
        )

    params = F.max_by(F.struct("model", "a", "b", "log_total"), "likelihood").alias(
        "rates"
    )
    best_fits = fits.groupBy("name").agg(params).select("rates.*")
    log_prob = (F.col("exponent") - F.col("log_total")).alias("chance")
    return _with_exponents(terms.filter(n > 0), best_fits).select(
        "name", "degree", "n", log_prob
    )
