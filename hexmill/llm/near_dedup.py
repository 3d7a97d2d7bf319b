"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

Each distinct text becomes a node with a signature. Each signature chunk is indexed once per symbol,
with that symbol masked out, so all pairs within the Hamming radius share a bucket. Candidate pairs
are verified on their full shingle sets, and the matches are grouped into connected components.

Candidate pairs are never materialized as rows. Buckets with the same minimum node, their leader,
are merged into a candidate group. Each group is compared in tiles of bounded size, which return
only each node's root. A large group is first split into blocks that each include the leader. Nodes
linked to the leader need no further comparison with each other, so only the unlinked nodes are
compared with the whole group. The cost for a group of close duplicates is thus linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmill.llm.arrays import matrix_to_list_array, slice_batches
from hexmill.llm.corpus import (
    content_digest,
    select_keyed_texts,
    materialize_lookup,
    exclude_documents,
)
from hexmill.llm.minhash import Shingles, SignatureScheme
from hexmill.operators.common import skew_join, union_all
from hexmill.operators.graph.components import connected_components_from_edges
from hexmill.runtime import materialize

_SLICE_BYTES = 4 << 20
# When sizing blocks, a node counts as one text per this many shingles, with a minimum of one.
_TYPICAL_SHINGLES = 1000
# Each node has about 190 index entries, and a task should be able to aggregate its share in memory.
_NODES_PER_TASK = 5000


def _compute_signatures(documents: DataFrame, scheme: SignatureScheme) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingles = Shingles(batch["text"], scheme.width)
            sizes = np.fromiter(map(len, shingles.sets(shingles.codes())), np.int64)
            columns = {
                "n_shingles": sizes,
                "signature": matrix_to_list_array(scheme.sign(shingles)),
            }
            yield pa.record_batch(
                {"key": batch["key"], "digest": batch["digest"], **columns}
            )

    texts = select_keyed_texts(documents).withColumn(
        "digest", content_digest(F.col("text"))
    )
    passthrough_ddl = texts.select("key", "digest").schema.toDDL()
    return texts.mapInArrow(
        compute_batch_signatures,
        f"{passthrough_ddl}, n_shingles bigint, signature array<bigint>",
    )


def _build_candidate_groups(nodes: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return distinct (leader, node) pairs for each node's buckets, excluding self-pairs."""
    masks = [
        int.from_bytes(
            bytes(255 * (i != masked_index) for i in range(8)), "little", signed=True
        )
        for masked_index in range(scheme.chunk_symbols)
    ]
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    entries = (
        nodes.repartition(max(nodes.count() // _NODES_PER_TASK, parallelism), "node")
        .select("node", F.posexplode("signature").alias("number", "chunk"))
        .select("*", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask"))
        .select(
            "node",
            F.xxhash64(
                "number", "mask", F.col("chunk").bitwiseAND(F.col("mask"))
            ).alias("bucket"),
        )
    )
    aggregates = (
        F.min("node").alias("leader"),
        F.max("node").alias("node"),
        F.count("*").alias("size"),
    )
    buckets = materialize(
        entries.groupBy("bucket").agg(*aggregates).filter(F.col("size") > 1)
    )
    # Most buckets contain only their min and max nodes, so only larger ones need to be joined back.
    large_buckets = materialize_lookup(
        buckets.filter(F.col("size") > 2).select("bucket", "leader")
    )
    members = union_all([buckets, skew_join(entries, large_buckets, ["bucket"])])
    return (
        members.filter(F.col("node") != F.col("leader"))
        .select("leader", "node")
        .distinct()
    )


def _link_tiles(
    tiles: DataFrame, node_data: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Compare the nodes in each tile (one or two blocks) and return (leader, node, root)."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        blocks = tile["block"].to_numpy()
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        split = np.count_nonzero(blocks == blocks[0])
        texts = tile["text"].combine_chunks()
        roots = tile["root"].to_numpy()
        roots = scheme.link(texts, signatures, roots, split)
        return pa.table({"leader": tile["leader"], "node": tile["node"], "root": roots})

    tile_data = skew_join(
        tiles.select("leader", "tile", "block", "node", "root"), node_data, ["node"]
    )
    schema = "leader bigint, node bigint, root bigint"
    return materialize(
        tile_data.groupBy("leader", "tile").applyInArrow(link_tile, schema)
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build single-block tiles that each include the candidate group's leader."""
    block_members = members.select(
        "leader", "node", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )
    leaders = block_members.withColumn("node", F.col("leader")).distinct()
    return union_all([block_members, leaders]).withColumns(
        {"tile": F.col("block"), "root": F.col("node")}
    )


def _build_unlinked_node_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each node not yet linked to its leader with its whole group."""
    is_unlinked = F.col("root") != F.col("leader")
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(is_unlinked, F.col("weight")))).alias("loose"),
        F.ceil(F.sum(F.when(is_unlinked, 0).otherwise(F.col("weight")))).alias("tied"),
    )
    # Unlinked blocks are numbered first. Linked blocks are not compared with each other.
    unlinked_blocks = F.col("loose")
    linked_blocks = F.col("tied")
    node_hash = F.xxhash64("node")
    block = F.when(is_unlinked, F.pmod(node_hash, unlinked_blocks)).otherwise(
        unlinked_blocks + F.pmod(node_hash, linked_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), unlinked_blocks + F.when(is_unlinked, linked_blocks).otherwise(0) - 1
    )
    tile = F.shiftleft(F.least("block", "partner"), 32) + F.greatest("block", "partner")
    return (
        skew_join(
            members,
            materialize_lookup(block_counts.filter(unlinked_blocks > 0)),
            ["leader"],
        )
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .withColumn("tile", tile)
    )


def _build_similarity_edges(
    documents: DataFrame, nodes: DataFrame, scheme: SignatureScheme, block_texts: int
) -> DataFrame:
    """Build edges that transitively connect all matching pairs, at most one per node and tile."""
    weight = F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLES, F.lit(1)) / block_texts
    weights = nodes.select("node", weight.alias("weight"))
    members = materialize(
        skew_join(_build_candidate_groups(nodes, scheme), weights, ["node"])
    )
    block_counts = materialize_lookup(
        members.groupBy("leader").agg(F.ceil(F.sum("weight")).alias("blocks"))
    )
    members = skew_join(members, block_counts, ["leader"])

    candidate_nodes = members.select(
        F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    candidate_lookup = materialize_lookup(
        nodes.join(candidate_nodes, "node").select("key", "node", "signature"), F.lit(4)
    )
    candidate_texts = skew_join(
        select_keyed_texts(documents), candidate_lookup, ["key"]
    )
    node_data = materialize(
        candidate_texts.select("node", "signature", "text").distinct()
    )

    node_roots = _link_tiles(_build_leader_tiles(members), node_data, scheme)
    if not block_counts.filter(F.col("blocks") > 1).isEmpty():
        multi_block_members = members.filter(F.col("blocks") > 1).join(
            node_roots, ["leader", "node"]
        )
        node_roots = node_roots.union(
            _link_tiles(
                _build_unlinked_node_tiles(multi_block_members), node_data, scheme
            )
        )
    non_root_nodes = node_roots.filter(F.col("root") != F.col("node"))
    return non_root_nodes.select(F.col("root").alias("src"), F.col("node").alias("dst"))


def _assign_components(
    documents: DataFrame,
    width: int,
    threshold: float,
    false_negative_rate: float,
    block_texts: int,
) -> DataFrame:
    """Return each row's key, n_shingles and the minimum key in its component (``first``)."""
    scheme = SignatureScheme.choose(width, threshold, false_negative_rate)
    signatures = materialize(_compute_signatures(documents, scheme))
    grouped_by_text = signatures.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_texts = grouped_by_text.agg(F.min("key").alias("key")).orderBy("key")
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    components = connected_components_from_edges(
        _build_similarity_edges(documents, nodes, scheme, block_texts)
    )
    component_keys = nodes.select(
        F.col("node").alias("component"), F.col("key").alias("first")
    )
    node_labels = skew_join(components, component_keys, ["component"]).select(
        F.col("id").alias("node"), "first"
    )
    canonical_key = F.coalesce("first", "key").alias("first")
    digest_labels = nodes.join(node_labels, "node", "left").select(
        "digest", canonical_key
    )
    return skew_join(signatures, digest_labels, ["digest"], "left").select(
        "key", "n_shingles", canonical_key
    )


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-5,
    block_texts: int = 512,
) -> DataFrame:
    """Group near duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    Text is split on ASCII whitespace, with A to Z lower-cased. Documents match if the Jaccard
    similarity of their ``width``-word shingle sets meets the threshold. There are no false
    positives, and a pair exactly at the threshold is missed with probability at most
    ``false_negative_rate``. component_id is the smallest id in the connected component, and rows
    with that id are marked as kept.

    Null or blank texts never match. Rows with a null id are included and sort last; a component
    containing only such rows has a null component_id and is kept. Rows that share an id are linked
    only through their texts.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("first.doc_id")
    return _assign_components(
        documents, width, threshold, false_negative_rate, block_texts
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-5,
    block_texts: int = 512,
) -> DataFrame:
    """Keep the first document, by ``document_key``, in each :func:`find_near_duplicates` group."""
    components = _assign_components(
        documents, width, threshold, false_negative_rate, block_texts
    )
    return exclude_documents(
        documents, components.filter(F.col("key") != F.col("first"))
    )
