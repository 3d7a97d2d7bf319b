"""A directed property graph backed by two DataFrames, with derived views for graph algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmill.operators.common import skew_join, union_all
from hexmill.runtime import materialize


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm reaches its iteration limit without converging."""


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse: src, dst."""
    return edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges as undirected pairs, with the smaller id as src."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Count edges per source vertex, including duplicates and self-loops: id, out_degree."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


@dataclass(frozen=True)
class Graph:
    """``vertices`` has a unique 64-bit ``id`` and any attributes; ``edges`` has src and dst."""

    vertices: DataFrame
    edges: DataFrame

    def size(self) -> DataFrame:
        """Return one row with the unfiltered vertex and edge counts."""
        edge_count = self.edges.agg(F.count("*")).scalar()
        return self.vertices.agg(F.count("*").alias("vertices")).withColumn(
            "edges", edge_count
        )

    def _ids_as(self, endpoint: str) -> DataFrame:
        return self.vertices.select(F.col("id").alias(endpoint))

    @cached_property
    def internal_edges(self) -> DataFrame:
        """The edges whose endpoints both exist in ``vertices``."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = skew_join(edges, self._ids_as(endpoint), [endpoint], "left_semi")
        return edges.select("src", "dst")

    @cached_property
    def contacts(self) -> DataFrame:
        """The internal edges in both directions, without duplicates or self-loops."""
        return symmetrize_edges(canonicalize_edges(self.internal_edges))

    def _flagged_edges(self) -> DataFrame:
        edges = self.edges
        for endpoint in ("src", "dst"):
            vertex_ids = self._ids_as(endpoint).withColumn(
                f"{endpoint}_missing", F.lit(False)
            )
            edges = skew_join(edges, vertex_ids, [endpoint], "left")
        return edges.select("src", "dst", "src_missing", "dst_missing").fillna(True)

    def dangling_edges(self) -> DataFrame:
        """Return edges with an endpoint not in ``vertices``: src, dst, src_missing, dst_missing."""
        return self._flagged_edges().filter(F.col("src_missing") | F.col("dst_missing"))

    def audit_edges(self) -> DataFrame:
        """Return one row that reconciles the raw edge count with the deduplicated contact count.

        ``links`` is the sum of ``dangling`` (missing endpoint), ``loops``, ``repeats`` (duplicates
        in the same direction), ``reverses`` (reciprocal edges) and ``contacts``.
        """
        src, dst = F.col("src"), F.col("dst")
        is_dangling = F.col("src_missing") | F.col("dst_missing")
        pairs = (
            self._flagged_edges()
            .groupBy(
                F.least(src, dst), F.greatest(src, dst), is_dangling.alias("dangling")
            )
            .agg(
                F.count("*").alias("links"),
                (F.max((src < dst).cast("int")) + F.max((src > dst).cast("int"))).alias(
                    "ways"
                ),
            )
        )
        edge_count = F.col("links")
        direction_count = F.col("ways")
        is_internal = ~F.col("dangling")
        counts = {
            "links": edge_count,
            "dangling": F.when(~is_internal, edge_count),
            "loops": F.when(is_internal & (direction_count == 0), edge_count),
            "repeats": F.when(
                is_internal & (direction_count > 0), edge_count - direction_count
            ),
            "reverses": F.when(is_internal & (direction_count == 2), 1),
            "contacts": F.when(is_internal & (direction_count > 0), 1),
        }
        return pairs.agg(
            *(
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in counts.items()
            )
        )

    def contact_degrees(self) -> DataFrame:
        """Count each vertex's distinct neighbours, with 0 for isolated vertices: id, degree."""
        endpoints = self.contacts.select(
            F.col("src").alias("id"), F.lit(1).alias("contact")
        )
        endpoints_and_vertices = union_all([endpoints, self.vertices.select("id")])
        return endpoints_and_vertices.groupBy("id").agg(
            F.count("contact").alias("degree")
        )

    def subgraphs(self, attribute: str, values: Sequence[str]) -> Graph:
        """Return the union of the subgraphs induced by each of the given attribute ``values``."""
        vertices = self.vertices.filter(F.col(attribute).isin(*values))
        sources = vertices.select(F.col("id").alias("src"), attribute)
        targets = vertices.select(F.col("id").alias("dst"), attribute)
        labelled_edges = skew_join(self.edges, sources, ["src"])
        edges = skew_join(
            labelled_edges, targets, ["dst", attribute], "left_semi"
        ).select("src", "dst")
        return ClosedGraph(vertices, edges)


class ClosedGraph(Graph):
    """A graph known to have no dangling edges, so endpoint validation is skipped."""

    @property
    def internal_edges(self) -> DataFrame:
        return self.edges


def build_indexed_graph(vertices: DataFrame, edges: DataFrame) -> ClosedGraph:
    """Build a graph with numeric ids from ids of any type, keeping the originals in ``given_id``.

    The mapping preserves order, so the smallest numeric id maps to the smallest original id.
    Dangling edges are dropped.
    """
    sorted_vertices = vertices.withColumnRenamed("id", "given_id").orderBy("given_id")
    vertices = materialize(
        sorted_vertices.withColumn("id", F.monotonically_increasing_id())
    )
    for endpoint in ("src", "dst"):
        id_mapping = vertices.select(F.col("given_id").alias(endpoint), "id")
        edges = (
            skew_join(edges, id_mapping, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    return ClosedGraph(vertices, materialize(edges))
