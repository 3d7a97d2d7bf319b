"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration, every vertex picks as its parent the vertex with the smallest hash among itself
and its neighbours, then takes its grandparent as its label. Vertices with the same label are
merged. A dense core contracts immediately and a path shrinks to nearly a third, so the iteration
count scales with the logarithm of the graph size rather than with the diameter. Each iteration runs
on the contracted graph and materializes one table, and a hub costs only a map-side minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.operators.common import skew_join, union_all
from hexmill.operators.graph.model import (
    Graph,
    NotConvergedError,
    symmetrize_edges,
    canonicalize_edges,
)
from hexmill.runtime import materialize, materialize_with_metrics


def _find_roots(edges: DataFrame, max_steps: int) -> DataFrame:
    """Label each vertex that has an edge with a root that uniquely identifies its component."""
    edges = materialize(edges)
    label_history = []
    for step in range(max_steps):
        parents = _select_parent_pointers(edges, step)
        labels = _compose_labels(parents, parents)
        labels_and_edges = union_all([labels, _contract_edges(edges, labels)])
        materialized, metrics = materialize_with_metrics(
            labels_and_edges, edges=F.count("src")
        )
        label_history.append(
            materialized.filter(F.col("id").isNotNull()).select("id", "root")
        )
        edges = materialized.filter(F.col("src").isNotNull()).select("src", "dst")
        if not metrics["edges"]:
            break
    else:
        raise NotConvergedError(f"Components are unfinished after {max_steps} steps")

    roots = label_history.pop()
    for labels in reversed(label_history):
        roots = _compose_labels(labels, roots)
    return roots


def _select_parent_pointers(edges: DataFrame, step: int) -> DataFrame:
    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(step), vertex_col)

    parent = F.when(
        hash_vertex("neighbour") < hash_vertex("id"), F.col("neighbour")
    ).otherwise(F.col("id"))
    return (
        symmetrize_edges(edges)
        .filter(
            F.col("src").isNotNull()
        )  # Match the filter joins infer so all uses share a shuffle
        .groupBy(F.col("src").alias("id"))
        .agg(F.min_by("dst", hash_vertex("dst")).alias("neighbour"))
        .select("id", parent.alias("root"))
    )


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each vertex's label through ``next_labels``, leaving unmatched labels unchanged."""
    root_mapping = next_labels.select(
        F.col("id").alias("root"), F.col("root").alias("later_root")
    )
    return skew_join(labels, root_mapping, ["root"], "left").select(
        "id", F.coalesce("later_root", "root").alias("root")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        labelled_edges = skew_join(
            edges, labels.withColumnRenamed("id", endpoint), [endpoint]
        )
        edges = labelled_edges.drop(endpoint).withColumnRenamed("root", endpoint)
    return canonicalize_edges(edges)


def _assign_roots(graph: Graph, max_steps: int = 64) -> DataFrame:
    roots = _find_roots(graph.internal_edges, max_steps)
    return graph.vertices.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )


def _label_by_min_id(vertex_roots: DataFrame) -> DataFrame:
    vertex_roots = materialize(vertex_roots.select("id", "root"))
    min_ids = vertex_roots.groupBy("root").agg(F.min("id").alias("component"))
    return skew_join(vertex_roots, min_ids, ["root"]).select("id", "component")


def connected_components(graph: Graph, max_steps: int = 64) -> DataFrame:
    """Label each vertex with the minimum id in its weakly connected component: id, component.

    Raises :class:`NotConvergedError` if the labels do not converge within ``max_steps``.
    """
    return _label_by_min_id(_assign_roots(graph, max_steps))


def connected_components_from_edges(edges: DataFrame, max_steps: int = 64) -> DataFrame:
    """Compute :func:`connected_components` for only the vertices that appear in ``edges``."""
    return _label_by_min_id(_find_roots(edges, max_steps))


def count_components(
    vertices: DataFrame, label_col: str = "component", *group_cols: str
) -> DataFrame:
    """Count distinct component labels, per group or overall: components, is_connected."""
    counts = vertices.groupBy(*group_cols).agg(
        F.count_distinct(label_col).alias("components")
    )
    return counts.withColumn("is_connected", F.col("components") == 1)


def connectivity(graph: Graph) -> DataFrame:
    """Return one row with the component count and whether the graph is connected."""
    return count_components(_assign_roots(graph), "root")


def component_sizes(graph: Graph) -> DataFrame:
    """Return the component size distribution, largest first: size, components."""
    sizes = _assign_roots(graph).groupBy("root").agg(F.count("*").alias("size"))
    return (
        sizes.groupBy("size")
        .agg(F.count("*").alias("components"))
        .orderBy(F.desc("size"))
    )


def subgraph_connectivity(
    graph: Graph, attribute: str, values: Sequence[str]
) -> DataFrame:
    """Return the connectivity of the subgraph induced by each attribute value.

    The subgraphs are vertex-disjoint, so a single run of the algorithm covers them all.
    """
    vertex_roots = _assign_roots(graph.subgraphs(attribute, values)).select(
        attribute, "root"
    )
    one_row = graph.vertices.sparkSession.range(1, numPartitions=1)
    group_placeholders = one_row.select(F.explode(F.lit(list(values))).alias(attribute))
    return count_components(
        union_all([vertex_roots, group_placeholders]), "root", attribute
    )
