"""Batch jobs over the page graph."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hexmill.operators.common import skew_join
from hexmill.operators.graph import components, degrees, page_types, pagerank
from hexmill.operators.graph.model import (
    ClosedGraph,
    Graph,
    build_indexed_graph,
    out_degrees,
)
from hexmill.operators.graph.spread import simulate_reach
from hexmill.runtime import run_concurrently, materialize
from hexmill.sources.files import read_edges, read_vertices
from hexmill.sources.store import Store

log = logging.getLogger(__name__)

# Page types whose induced subgraph connectivity is reported by default.
STUDIED_TYPES = ("government", "tvshow")


def load_graph(
    spark: SparkSession, vertices: str, edges: str, separator: str = ","
) -> Graph:
    """Parse and materialize the vertex and edge files, for jobs that read the graph repeatedly."""
    return Graph(
        *run_concurrently(
            spark,
            lambda: materialize(read_vertices(spark, vertices, separator)),
            lambda: materialize(read_edges(spark, edges, separator)),
        )
    )


def study(
    spark: SparkSession,
    vertices: str,
    edges: str,
    output: str,
    separator: str = ",",
    types: Sequence[str] = STUDIED_TYPES,
) -> Store:
    """Report on a page graph's size, connectivity, PageRank extremes, simulated reach and degrees.

    Nothing is published if an algorithm fails to converge.
    """
    graph = load_graph(spark, vertices, edges, separator)
    closed_graph = ClosedGraph(graph.vertices, materialize(graph.internal_edges))
    ranks, component_labels, type_connectivity, reach = run_concurrently(
        spark,
        lambda: pagerank.pagerank(closed_graph),
        lambda: components.connected_components(closed_graph),
        lambda: components.subgraph_connectivity(closed_graph, "page_type", types),
        lambda: simulate_reach(closed_graph),
    )
    extremes = pagerank.top_ranked_degree_extremes(
        pagerank.rank_vs_degree(ranks, graph.edges)
    )

    store = Store(spark, output)
    store.replace(
        size=graph.size(),
        dangling_links=graph.dangling_edges(),
        components=component_labels,
        connectivity=components.count_components(component_labels),
        type_connectivity=type_connectivity,
        ranks=ranks,
        extremes=extremes,
        dominant_types=pagerank.most_frequent_value(extremes),
        spread=reach,
        histogram=degrees.histogram(
            degrees.compute_degree_frequencies(out_degrees(graph.edges), "out_degree")
        ),
    )
    log.info(
        "Links with an end that is no page: %d", store.read("dangling_links").count()
    )
    return store


def rank_pages(
    spark: SparkSession,
    vertices: str,
    edges: str,
    output: str,
    separator: str = ",",
    types: Sequence[str] = STUDIED_TYPES,
) -> Store:
    """Compute each page's connected component, out-degree and PageRank, allowing string page ids.

    Ids are matched exactly, and each component is labeled with its smallest id. Writes ``pages``,
    ``connectivity`` and ``type_connectivity``, or nothing if an algorithm fails to converge.
    """
    pages, links = run_concurrently(
        spark,
        lambda: materialize(read_vertices(spark, vertices, separator, text_ids=True)),
        lambda: materialize(read_edges(spark, edges, separator, text_ids=True)),
    )
    graph = build_indexed_graph(pages, links)
    ranks, component_labels, type_connectivity = run_concurrently(
        spark,
        lambda: pagerank.pagerank(graph),
        lambda: components.connected_components(graph),
        lambda: components.subgraph_connectivity(graph, "page_type", types),
    )
    id_map = graph.vertices.select(
        F.col("id").alias("component"), F.col("given_id").alias("name")
    )
    page_metrics = (
        ranks.join(skew_join(component_labels, id_map, ["component"]), "id")
        .drop("id", "component")
        .withColumnsRenamed({"given_id": "id", "name": "component"})
        .join(out_degrees(links), "id", "left")
        .fillna(0, "out_degree")
    )
    store = Store(spark, output)
    store.replace(
        pages=page_metrics.select(
            "id", "page_name", "page_type", "component", "out_degree", "pagerank"
        ),
        connectivity=components.count_components(component_labels),
        type_connectivity=type_connectivity,
    )
    return store


def publish_page_types(graph: Graph, output: str) -> Store:
    """Write every page's predicted type to ``predictions`` and held-out accuracy to ``quality``."""
    store = Store(graph.vertices.sparkSession, output)
    with store.commit() as commit:
        commit.replace(predictions=page_types.predict_page_types(graph))
        commit.replace(
            quality=page_types.evaluate_predictions(commit.read("predictions"))
        )
    log.info("Page types on held-out pages: %s", store.read("quality").first().asDict())
    return store


def classify_pages(
    spark: SparkSession, vertices: str, edges: str, output: str, separator: str = ","
) -> Store:
    """Predict each page's type from its name and links, to fill in missing types."""
    return publish_page_types(load_graph(spark, vertices, edges, separator), output)
