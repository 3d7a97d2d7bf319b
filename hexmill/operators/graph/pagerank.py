"""PageRank with a convergence tolerance (Brin and Page, 1998), and reports derived from it.

Uses delta propagation. Every vertex starts with a delta of ``reset``. A vertex is active while its
delta exceeds the tolerance, and distributes that delta over its out-edges. The damped sum of a
vertex's incoming messages is its next delta, and its rank is the sum of all its deltas. Edges are
partitioned once, so each iteration shuffles only the deltas, which quickly become sparse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.operators.common import select_top_and_bottom_k, union_all
from hexmill.operators.graph.model import Graph, NotConvergedError, out_degrees
from hexmill.operators.running import get_group_limit
from hexmill.runtime import cached, materialize, materialize_with_metrics, clone_session

_MAX_ADJACENCY_LIST_SIZE = 100_000
_MAX_HUBS = 1_000_000
_MIN_EDGES_PER_TASK = 100_000
_MAX_EDGES_PER_TASK = 10_000_000
# Each task holds its vertices in a hash table, which cannot spill to disk.
_MAX_VERTICES_PER_TASK = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 5

# Sizes and hubs are computed up front, so AQE would replan every iteration with no benefit.
# Omitting the codegen stage ID from class names lets all iterations reuse one compiled class.
_ITERATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Compare deltas to 12 decimals so that summation order cannot affect which vertices are active.
_ACTIVE_VERTEX_CONDITION = "(change > {tolerance!r}D + 5E-13D)"


@dataclass(frozen=True)
class _Adjacency:
    """Adjacency lists of bounded size. Hubs (high-degree vertices) are sharded across tasks."""

    lists: DataFrame
    hubs: DataFrame | None

    @classmethod
    def of(cls, edges: DataFrame, hubs: DataFrame | None) -> _Adjacency:
        edges = edges.withColumnRenamed("src", "id")
        keys, degree = ["id"], F.count("*")
        if hubs is not None:
            shard = F.pmod(F.xxhash64("serial"), F.coalesce("shards", F.lit(1)))
            edges = edges.join(hubs, "id", "left").withColumn("shard", shard)
            keys = ["id", "shard"]
            degree = F.coalesce(F.max("out_degree"), degree)
        aggregates = F.collect_list("dst").alias("targets"), degree.alias("degree")
        return cls(edges.repartition(*keys).groupBy(*keys).agg(*aggregates), hubs)

    def iterate(self, state: DataFrame, is_active: str, damping: float) -> DataFrame:
        """Run one iteration on rows of id, ``change`` (delta) and ``settled`` (sum of past deltas).

        Each vertex sends its accumulated rank as a message to itself, so an iteration reads its
        input only once and several iterations can be chained into one query plan.
        """
        join_keys, is_primary_shard = ["id"], "true"
        if self.hubs is not None:
            shards = F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)
            state = state.join(self.hubs, "id", "left").withColumn(
                "shard", F.explode(shards)
            )
            join_keys = ["id", "shard"]
            is_primary_shard = "shard = 0"
        receivers = (
            f"if(degree > 0 AND {is_active}, concat(array(id), targets), array(id))"
        )
        return (
            state.hint("shuffle_hash")
            .join(self.lists, join_keys, "left")
            .selectExpr("*", f"posexplode({receivers}) AS (place, receiver)")
            .groupBy(F.expr("receiver AS id"))
            .agg(
                F.expr(
                    f"{damping!r}D * sum(if(place > 0, change / degree, 0)) AS change"
                ),
                F.expr(
                    f"sum(if(place = 0 AND {is_primary_shard}, settled + change, 0)) AS settled"
                ),
            )
        )


def _build_adjacency(
    edges: DataFrame, num_vertices: int
) -> tuple[_Adjacency, DataFrame]:
    """Build the adjacency lists and out-degrees in a session configured for iteration."""
    spark = edges.sparkSession
    iteration_session = clone_session(spark, _ITERATION_CONF)
    edges = materialize(
        edges.withColumn("serial", F.monotonically_increasing_id()), iteration_session
    )
    degrees, metrics = materialize_with_metrics(
        out_degrees(edges), edges=F.sum("out_degree"), largest=F.max("out_degree")
    )
    num_edges = metrics["edges"] or 0
    parallelism = min(
        num_edges // _MIN_EDGES_PER_TASK, spark.sparkContext.defaultParallelism - 1
    )
    num_partitions = (
        max(
            num_edges // _MAX_EDGES_PER_TASK,
            num_vertices // _MAX_VERTICES_PER_TASK,
            parallelism,
        )
        + 1
    )
    iteration_session.conf.set("spark.sql.shuffle.partitions", num_partitions)

    # Each hub has more than a fixed fraction of the edges, which bounds the broadcast size.
    max_list_size = max(
        min(_MAX_ADJACENCY_LIST_SIZE, get_group_limit(spark)), num_edges // _MAX_HUBS
    )
    if (metrics["largest"] or 0) <= max_list_size:
        return _Adjacency.of(edges, None), degrees
    hubs = degrees.filter(F.col("out_degree") > max_list_size)
    hubs = materialize(
        hubs.withColumn("shards", F.ceil(2 * F.col("out_degree") / max_list_size))
    )
    return _Adjacency.of(edges, F.broadcast(hubs)), degrees


def _compute_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    reset: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Return ``vertices`` with their PageRank and their out-degree in ``edges``."""
    if not (0 < reset < 1 and tolerance > 0):
        raise ValueError("Expected 0 < reset < 1 and a positive tolerance")
    is_active = _ACTIVE_VERTEX_CONDITION.format(tolerance=float(tolerance))
    adjacency, degrees = _build_adjacency(edges, vertices.count())
    # Every vertex gets its initial delta here; `settled` starts at -reset to avoid double counting.
    partial_ranks = [vertices.select("id", F.lit(reset).alias("rank"))]
    state = degrees.select(
        "id", F.lit(reset).alias("change"), F.lit(-reset).alias("settled")
    )
    with cached(adjacency.lists):
        for iteration in range(0, max_iterations, _ITERATIONS_PER_CHECKPOINT):
            for _ in range(min(_ITERATIONS_PER_CHECKPOINT, max_iterations - iteration)):
                state = adjacency.iterate(state, is_active, 1.0 - reset)
            state, metrics = materialize_with_metrics(
                state, senders=F.count_if(F.expr(is_active))
            )
            partial_ranks.append(
                state.selectExpr("id", f"settled + if({is_active}, 0, change) AS rank")
            )
            if not metrics["senders"]:
                break
            state = state.filter(is_active).withColumn("settled", F.lit(0.0))
        else:
            raise NotConvergedError(
                f"PageRank is unfinished after {max_iterations} iterations"
            )

    degree = F.coalesce(F.sum("out_degree"), F.lit(0)).alias("degree")
    totals = (
        union_all([*partial_ranks, degrees])
        .groupBy("id")
        .agg(F.sum("rank").alias("rank"), degree)
    )
    ranks, metrics = materialize_with_metrics(totals, mean=F.avg("rank"))
    normalized_rank = F.col("rank") / (metrics["mean"] or 1.0)
    return vertices.join(
        ranks.select("id", "degree", normalized_rank.alias("pagerank")), "id"
    )


def pagerank(
    graph: Graph,
    reset: float = 0.15,
    tolerance: float = 0.01,
    max_iterations: int = 500,
) -> DataFrame:
    """Return vertices with ``pagerank`` scaled to mean 1. Duplicate edges and self-loops count."""
    ranked = _compute_pagerank(
        graph.vertices, graph.internal_edges, reset, tolerance, max_iterations
    )
    return ranked.select(*graph.vertices.columns, "pagerank")


def undirected_pagerank(
    graph: Graph,
    reset: float = 0.15,
    tolerance: float = 0.01,
    max_iterations: int = 500,
) -> DataFrame:
    """Compute PageRank over deduplicated, undirected edges: id, degree, pagerank."""
    return _compute_pagerank(
        graph.vertices.select("id"), graph.contacts, reset, tolerance, max_iterations
    )


def rank_vs_degree(ranked: DataFrame, edges: DataFrame) -> DataFrame:
    """Join ranked vertices with their ``out_degree``, dropping vertices with no out-edges."""
    return ranked.join(out_degrees(edges), "id")


def top_ranked_degree_extremes(
    ranks_and_degrees: DataFrame, top: int = 1_000, k: int = 50
) -> DataFrame:
    """Among the ``top`` vertices by rank, return the top and bottom ``k`` by out-degree."""
    top_ranked = ranks_and_degrees.orderBy(F.round("pagerank", 9).desc(), "id").limit(
        top
    )
    return select_top_and_bottom_k(
        materialize(top_ranked), "out_degree", "id", k, high="most", low="fewest"
    )


def most_frequent_value(extremes: DataFrame, attribute: str = "page_type") -> DataFrame:
    """Return the most frequent non-null ``attribute`` value per ``side``, and its count ``n``."""
    counts = (
        extremes.filter(F.col(attribute).isNotNull())
        .groupBy("side", attribute)
        .agg(F.count("*").alias("n"))
    )
    mode = F.min_by(attribute, F.struct(-F.col("n"), attribute))
    return counts.groupBy("side").agg(mode.alias(attribute), F.max("n").alias("n"))


def rank_degree_fit(ranks_and_degrees: DataFrame) -> DataFrame:
    """Fit a least-squares regression of rank on out-degree: n, slope, intercept, correlation."""

    def has_variance(column: Column) -> Column:
        return F.max(column) - F.min(column) > 1e-12 * F.max(column)

    rank = F.col("pagerank")
    degree = F.col("out_degree")
    stddev_product = F.stddev_pop(rank) * F.stddev_pop(degree)
    correlation = F.try_divide(F.covar_pop(rank, degree), stddev_product)
    return ranks_and_degrees.agg(
        F.count("*").alias("n"),
        F.when(has_variance(degree), F.regr_slope(rank, degree)).alias("slope"),
        F.when(has_variance(degree), F.regr_intercept(rank, degree)).alias("intercept"),
        F.when(has_variance(degree) & has_variance(rank), correlation).alias(
            "correlation"
        ),
    )
