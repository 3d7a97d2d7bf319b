"""Simulate a post's reach when every reached page forwards it to a percentage of its contacts."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexmill.operators.common import skew_join, union_all
from hexmill.operators.graph.model import Graph, symmetrize_edges, canonicalize_edges
from hexmill.operators.running import GroupedRows, get_group_limit, preceding_count
from hexmill.runtime import cached, materialize, materialize_with_metrics


def simulate_reach(
    graph: Graph,
    percents: Sequence[int] = (25,),
    steps: int = 5,
    seed: int = 42,
    source: int | None = None,
) -> DataFrame:
    """Count the pages reached per sharing percentage and step: share_pct, step, new_pages, total.

    The post starts at ``source``, which defaults to the page with the highest degree. At each
    step, every reached page samples the given percentage of all its contacts, rounded up. For
    reproducibility, it takes those with the smallest MD5 digest of ``seed:step:page:contact``.

    A higher percentage selects a superset of the contacts, so one traversal covers all
    ``percents`` by tracking the minimum percentage at which each page is reached.
    """
    percents = sorted(set(percents))
    if not percents or percents[0] < 1 or percents[-1] > 100:
        raise ValueError("Expected at least one share, each from 1 to 100 percent")
    contacts = symmetrize_edges(materialize(canonicalize_edges(graph.internal_edges)))
    contacts_and_vertices = union_all(
        [contacts, graph.vertices.select(F.col("id").alias("src"))]
    )
    degrees, metrics = materialize_with_metrics(
        contacts_and_vertices.groupBy("src").agg(F.count("dst").alias("degree")),
        largest=F.max("degree"),
        total=F.sum("degree"),
    )
    limit = get_group_limit(degrees.sparkSession, metrics["total"] or 0)
    has_hub = (metrics["largest"] or 0) > limit

    def group_by_page(reached: DataFrame, contacts: DataFrame) -> list[GroupedRows]:
        if not has_hub:
            return [GroupedRows(contacts.join(reached, "src"), ["src"])]
        is_hub = F.col("degree") > limit
        num_ranges = metrics["total"] // limit + 1
        return [
            GroupedRows(skew_join(contacts, reached.filter(~is_hub), ["src"]), ["src"]),
            GroupedRows(
                skew_join(contacts, reached.filter(is_hub), ["src"]),
                ["src"],
                num_ranges,
            ),
        ]

    if source is None:
        source_page = degrees.orderBy(F.desc("degree"), "src").limit(1)
    else:
        source_page = degrees.filter(F.col("src") == source)

    reached_by_step = [
        materialize(source_page.withColumn("least_share", F.lit(percents[0])))
    ]
    # If there are no hubs, partition contacts by page once to avoid shuffling them at every step.
    with (
        nullcontext(contacts) if has_hub else cached(contacts.repartition("src"))
    ) as edges:
        for step in range(1, steps + 1):
            sampled = _sample_contacts(
                group_by_page(reached_by_step[-1], edges), percents, f"{seed}:{step}"
            )
            reached = union_all([reached_by_step[-1], sampled]).groupBy("src")
            min_percents = reached.agg(F.min("least_share").alias("least_share"))
            reached_by_step.append(materialize(min_percents.join(degrees, "src")))
    return _count_reach(reached_by_step, percents)


def _sample_contacts(
    contacts: list[GroupedRows], percents: list[int], step_seed: str
) -> DataFrame:
    """Sample each reached page's contacts, with the minimum percentage that reaches each one."""
    digest = F.md5(F.concat_ws(":", F.lit(step_seed), "src", "dst"))
    ranked = union_all(
        grouped.running([digest], ahead=preceding_count()) for grouped in contacts
    )
    rank, degree = F.col("ahead"), F.col("degree")
    min_pct = F.coalesce(*(F.when(rank * 100 < degree * pct, pct) for pct in percents))
    return ranked.filter(min_pct.isNotNull()).select(
        F.col("dst").alias("src"),
        F.greatest("least_share", min_pct).alias("least_share"),
    )


def _count_reach(reached_by_step: list[DataFrame], percents: list[int]) -> DataFrame:
    totals = (
        union_all(
            reached.withColumn("step", F.lit(step))
            for step, reached in enumerate(reached_by_step)
        )
        .withColumn("share_pct", F.explode(F.lit(percents)))
        .filter(F.col("share_pct") >= F.col("least_share"))
        .groupBy("share_pct", "step")
        .agg(F.count("*").alias("total"))
    )
    previous_total = F.lag("total", default=0).over(
        Window.partitionBy("share_pct").orderBy("step")
    )
    return totals.select(
        "share_pct",
        "step",
        (F.col("total") - previous_total).alias("new_pages"),
        "total",
    )
