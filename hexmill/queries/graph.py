"""Queries over the ``page_nodes`` and ``page_links`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexmill.operators.graph import components, degrees, pagerank, scale_free, spread
from hexmill.operators.graph.model import Graph, out_degrees
from hexmill.plans.graph import STUDIED_TYPES, publish_page_types
from hexmill.runtime import new_scratch_path
from hexmill.sources.tables import read_table


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_links").toDF("src", "dst")


def _read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "page_nodes"), _read_links(spark, data_dir)
    )


def _out_degree_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.compute_degree_frequencies(
        link_counts(spark, data_dir), "out_degree"
    )


def _contact_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.compute_degree_frequencies(
        _read_graph(spark, data_dir).contact_degrees(), "degree"
    )


def page_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page with its connected component."""
    return components.connected_components(_read_graph(spark, data_dir))


def connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the page graph is connected."""
    return components.connectivity(_read_graph(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connected components by size, showing whether one giant component dominates."""
    return components.component_sizes(_read_graph(spark, data_dir))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling, self-loop, duplicate and reciprocal links, and distinct undirected edges."""
    return _read_graph(spark, data_dir).audit_edges()


def type_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the subgraphs induced by government and TV show pages are each connected."""
    return components.subgraph_connectivity(
        _read_graph(spark, data_dir), "page_type", STUDIED_TYPES
    )


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's outgoing links."""
    return out_degrees(_read_links(spark, data_dir))


def page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank."""
    return pagerank.pagerank(_read_graph(spark, data_dir))


def mutual_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank, treating links as undirected."""
    return pagerank.undirected_pagerank(_read_graph(spark, data_dir))


def rank_vs_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank and out-degree of each page with outgoing links."""
    return pagerank.rank_vs_degree(
        page_ranks(spark, data_dir), _read_links(spark, data_dir)
    )


def ranked_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 and bottom 50 pages by out-degree among the top 1,000 by PageRank."""
    return pagerank.top_ranked_degree_extremes(rank_vs_degree(spark, data_dir))


def dominant_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent type in the high and low out-degree groups of top-ranked pages."""
    return pagerank.most_frequent_value(ranked_extremes(spark, data_dir))


def rank_degree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of PageRank on out-degree."""
    return pagerank.rank_degree_fit(rank_vs_degree(spark, data_dir))


def post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a post's reach per step when pages share it with 25 percent of their neighbours."""
    return spread.simulate_reach(_read_graph(spark, data_dir)).drop("share_pct")


def post_reach_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a post's reach per step when shared with 10, 25, 50 and 100 percent of neighbours."""
    return spread.simulate_reach(
        _read_graph(spark, data_dir), percents=(10, 25, 50, 100)
    )


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages in 20 equal-width out-degree bins."""
    return degrees.histogram(_out_degree_frequencies(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per undirected degree, with the fraction at or above each degree (CCDF)."""
    return degrees.distribution(_contact_frequencies(spark, data_dir))


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles and a tail exponent of the out-degrees."""
    return degrees.profile(_out_degree_frequencies(spark, data_dir))


def degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the out-degrees."""
    return degrees.approximate_quantiles(link_counts(spark, data_dir), "out_degree")


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the out-degree tail, estimating its lower cutoff and exponent."""
    return degrees.fit_power_law(_out_degree_frequencies(spark, data_dir))


def scale_free_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a power law fits the undirected degrees better than alternative distributions."""
    return scale_free.scale_free_test(_contact_frequencies(spark, data_dir))


def predicted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's type with a model trained on other pages' names, links and types."""
    store = publish_page_types(
        _read_graph(spark, data_dir), new_scratch_path(spark, "types")
    )
    return store.read("predictions")
