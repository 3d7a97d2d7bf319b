"""Vertex degree statistics.

Most functions take a *frequency table* with one row per distinct degree. Distinct degrees sum to at
most the number of edges E, so there are fewer than sqrt(2E) of them. That bound makes it safe for
exact quantiles and tail fits to use an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmill.runtime import materialize


def compute_degree_frequencies(degrees: DataFrame, column: str) -> DataFrame:
    """Count vertices per degree: degree, n."""
    return degrees.groupBy(F.col(column).alias("degree")).agg(F.count("*").alias("n"))


def _reverse_cumulative_sum(value: Column, *partition_cols: str) -> Column:
    """Sum ``value`` over all degrees greater than or equal to the current row's."""
    return F.sum(value).over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("degree"))
    )


def distribution(frequencies: DataFrame) -> DataFrame:
    """Add the complementary CDF (CCDF): the fraction of vertices with at least each degree."""
    ccdf = _reverse_cumulative_sum(F.col("n")) / F.sum("n").over(Window.partitionBy())
    return frequencies.withColumn("share_at_least", ccdf).orderBy("degree")


def histogram(frequencies: DataFrame, bins: int = 20) -> DataFrame:
    """Count vertices in equal-width bins from the minimum to the maximum degree: bin, lo, hi, n.

    Empty bins are kept. If all degrees are equal, the bins span half a unit to either side.
    """
    low, width = F.col("low"), F.col("width")
    global_window = Window.partitionBy()
    with_bounds = frequencies.withColumn(
        "low", F.min("degree").over(global_window)
    ).withColumn("width", F.max("degree").over(global_window) - low)
    # Use integer division so rounding errors can't put a degree on a bin edge in the wrong bin.
    assigned_bin = F.when(width == 0, bins // 2).otherwise(
        F.least(F.expr(f"(degree - low) * {bins} DIV width"), F.lit(bins - 1))
    )

    def compute_bin_edge(index: Column) -> Column:
        return F.when(width == 0, low - 0.5 + index / bins).otherwise(
            low + index * width / bins
        )

    index = F.col("bin")
    return (
        with_bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(
            "bin",
            compute_bin_edge(index).alias("lo"),
            compute_bin_edge(index + 1).alias("hi"),
        )
        .agg(F.sum(F.when(index == assigned_bin, F.col("n")).otherwise(0)).alias("n"))
        .orderBy("bin")
    )


def profile(
    frequencies: DataFrame, percents: Sequence[int] = (50, 90, 99), k_min: int = 1
) -> DataFrame:
    """Compute exact quantiles, maximum, mean and the tail exponent for degrees >= ``k_min``."""
    degree, n = F.col("degree"), F.col("n")
    cumulative_counts = frequencies.withColumns(
        {
            "up_to": F.sum(n).over(Window.orderBy("degree")),
            "vertices": F.sum(n).over(Window.partitionBy()),
        }
    )

    def compute_quantile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("vertices") * percent, degree)
        )

    tail_count = F.when(degree >= k_min, n)
    statistics = {
        **{f"p{percent}": compute_quantile(percent) for percent in percents},
        "max": F.max(degree),
        "mean": F.sum(degree * n) / F.sum(n),
        "tail_exponent": 1
        + F.sum(tail_count) / F.sum(tail_count * F.log(degree / (k_min - 0.5))),
    }
    return (
        cumulative_counts.agg(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )
        .unpivot([], None, "statistic", "value")
        .dropna()
    )


def approximate_quantiles(
    degrees: DataFrame,
    column: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles with a sketch, with rank error <= ``n / accuracy``: percent, n, degree."""
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in percents], accuracy
    )
    return (
        degrees.agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select("n", F.posexplode("estimates").alias("at", "degree"))
        .select(F.get(F.lit(list(percents)), "at").alias("percent"), "n", "degree")
    )


def fit_power_law_by_group(
    frequencies: DataFrame, group_col: str, min_tail: int = 50
) -> DataFrame:
    """Compute :func:`fit_power_law` separately for each network identified by ``group_col``."""
    degree = F.col("degree")
    n = F.col("n")
    n_tail = F.col("n_tail")
    tail_sums = _reverse_cumulative_sum(n, group_col).alias(
        "n_tail"
    ), _reverse_cumulative_sum(n * F.log(degree), group_col).alias("log_sum")
    tails = materialize(frequencies.select(group_col, degree, *tail_sums))
    curves = tails.groupBy(group_col).agg(
        F.collect_list(F.struct("degree", "n_tail")).alias("curve")
    )

    def compute_ccdf_error(point: Column) -> Column:
        fitted_ccdf = F.pow(
            (point["degree"] - 0.5) / (degree - 0.5), 1 - F.col("alpha")
        )
        return F.when(
            point["degree"] >= degree, F.abs(point["n_tail"] / n_tail - fitted_ccdf)
        )

    # Salt the join: hash each network's candidates into buckets and replicate its curve to each.
    num_buckets = frequencies.sparkSession.sparkContext.defaultParallelism
    fit = F.struct(degree.alias("k_min"), "n_tail", "alpha", "distance")
    return (
        tails.filter(n_tail >= min_tail)
        .withColumn("lane", F.pmod(F.hash(degree), F.lit(num_buckets)))
        .repartition(num_buckets, group_col, "lane")
        .join(
            curves.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
            ),
            [group_col, "lane"],
        )
        .withColumn(
            "alpha", 1 + n_tail / (F.col("log_sum") - n_tail * F.log(degree - 0.5))
        )
        .withColumn("distance", F.array_max(F.transform("curve", compute_ccdf_error)))
        .groupBy(group_col)
        .agg(F.min_by(fit, F.struct(F.round("distance", 9), degree)).alias("fit"))
        .select(group_col, "fit.*")
    )


def fit_power_law(frequencies: DataFrame, min_tail: int = 50) -> DataFrame:
    """Fit a power law to the tail of the degree distribution (Clauset, Shalizi and Newman, 2009).

    Each degree with at least ``min_tail`` vertices at or above it is a candidate lower cutoff.
    Returns the fit with the smallest Kolmogorov-Smirnov distance: k_min, n_tail, alpha, distance.
    The result is empty if there are no candidates.
    """
    single_group = frequencies.withColumn("network", F.lit(0))
    return fit_power_law_by_group(single_group, "network", min_tail).drop("network")
