"""Approximate nearest neighbour search by cosine similarity, using a distributed kd-tree.

The top of the tree (see ``kdtree``) is fitted on a bounded sample and assigns every vector to a
cell. Oversized cells, such as those with many identical vectors, are split into partitions. Each
task builds a local tree for one partition and searches it for one block of queries. A query first
searches a partition of its own cell. Those results set the search radius for the stopping test,
and the query is then routed only to cells within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexmill.llm.kdtree import (
    CellSearch,
    KdTree,
    Projection,
    squared_box_distances,
    chi_square_quantile,
    normalize_rows,
)
from hexmill.operators.common import skew_join
from hexmill.runtime import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ROUTING_BATCH_SIZE = 1 << 15


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    columns = F.col("vec_id").cast("long"), F.col("embedding").cast(
        "array<double>"
    ).alias("vector")
    return vectors.select(*columns).filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


class NeighbourIndex:
    """A nearest neighbour index over the valid rows of ``vectors`` (vec_id, embedding).

    A row is excluded if its id is null, or its vector is null, is zero, contains a null or
    non-finite value, or does not have the most common dimension. The top of the tree is fitted on
    at most ``sample_rows`` rows. Each true neighbour is found with probability at least
    ``confidence``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        projections: int = 12,
        confidence: float = 0.98,
        cell_rows: int = 16_384,
        sample_rows: int = 32_768,
        seed: int = 0,
    ):
        valid_vectors = _filter_valid_vectors(vectors)
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        self._length, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not count:
            return
        valid_vectors = valid_vectors.filter(F.size("vector") == self._length)
        matrix = np.random.default_rng(seed).standard_normal(
            (self._length, projections)
        )
        self._projection = Projection(
            matrix, chi_square_quantile(confidence, projections)
        )

        sample_key = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count))
        sample = (
            valid_vectors.filter(sample_key < sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        points = (
            _units(sample["vector"]) @ matrix
            if len(sample)
            else np.zeros((1, projections))
        )
        self._top = KdTree(points, math.ceil(math.log2(count / cell_rows)))

        self._rows = materialize(self._in_own_cell(valid_vectors))
        num_partitions = F.ceil(F.count("*") / (2 * cell_rows)).alias("parts")
        # Safe to broadcast: the number of cells is bounded by the sample size.
        self._parts = F.broadcast(
            materialize(self._rows.groupBy("cell").agg(num_partitions))
        )

    def _in_own_cell(self, vectors: DataFrame) -> DataFrame:
        top_tree = self._top
        matrix = self._projection.matrix

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = top_tree.leaf_of(_units(batch["vector"]) @ matrix)
                yield batch.append_column("cell", pa.array(cells))

        schema = "vec_id bigint, vector array<double>, cell bigint"
        return vectors.distinct().mapInArrow(assign_cells, schema)

    def _in_own_part(self, vectors: DataFrame) -> DataFrame:
        partition = F.pmod(
            F.xxhash64("vec_id", "vector"), F.coalesce("parts", F.lit(1))
        )
        return (
            vectors.join(self._parts, "cell", "left")
            .withColumn("part", partition)
            .drop("parts")
        )

    def _in_parts_within_reach(self, queries: DataFrame) -> DataFrame:
        """Route each query to every other partition that may yield a score above its ``floor``."""
        projection = self._projection
        lower_bounds = self._top.lows
        upper_bounds = self._top.highs
        chunk_size = max(1, _ROUTING_BATCH_SIZE // len(lower_bounds))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch.slice(offset, chunk_size)
                    for offset in range(0, len(batch), chunk_size)
                ):
                    points = _units(chunk["vector"]) @ projection.matrix
                    squared_radii = projection.reach(chunk["floor"].to_numpy())
                    rows, cells = np.nonzero(
                        squared_box_distances(points, lower_bounds, upper_bounds)
                        <= squared_radii[:, None]
                    )
                    yield chunk.take(rows).append_column("cell", pa.array(cells))

        queries = queries.withColumnsRenamed({"cell": "own_cell", "part": "own_part"})
        routed = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cell bigint"
        )
        all_partitions = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        is_other_partition = (F.col("cell") != F.col("own_cell")) | (
            F.col("part") != F.col("own_part")
        )
        return (
            routed.join(self._parts, "cell")
            .withColumn("part", all_partitions)
            .filter(is_other_partition)
        )

    def _search_parts(self, routed: DataFrame, k: int, block_queries: int) -> DataFrame:
        projection = self._projection

        def search_partition(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            if not len(queries) or not len(vectors):
                empty_ids = np.empty(0, np.int64)
                return pa.table(
                    {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
                )
            vectors = vectors.sort_by("vec_id")
            query_ids = queries["vec_id"].to_numpy()
            local_index = CellSearch(
                vectors["vec_id"].to_numpy(), _units(vectors["vector"]), projection
            )
            min_scores = queries["floor"].to_numpy()
            neighbour_ids, scores = local_index.nearest(
                query_ids, _units(queries["vector"]), min_scores, k
            )
            is_valid = np.isfinite(scores)
            return pa.table(
                {
                    "query_id": query_ids[is_valid.nonzero()[0]],
                    "vec_id": neighbour_ids[is_valid],
                    "score": scores[is_valid],
                }
            )

        partition_keys = ["cell", "part"]
        task_keys = ["cell", "part", "block"]
        routed = materialize(
            routed.select(*partition_keys, "vec_id", "vector", "floor")
        )
        block_counts = routed.groupBy(partition_keys).agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
        query_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        queries = (
            skew_join(routed, block_counts, partition_keys)
            .withColumn("block", query_block)
            .drop("blocks")
        )
        vectors = skew_join(self._in_own_part(self._rows), block_counts, partition_keys)
        replicated_vectors = vectors.withColumn("block", all_blocks).drop("blocks")
        cogrouped = queries.groupBy(task_keys).cogroup(
            replicated_vectors.groupBy(task_keys)
        )
        return cogrouped.applyInArrow(
            search_partition, "query_id bigint, vec_id bigint, score double"
        )

    def search(
        self, queries: DataFrame, k: int = 5, block_queries: int = 8192
    ) -> DataFrame:
        """Return the top k neighbours found per valid query as (query_id, rank, vec_id, score).

        The score is the cosine similarity in double precision, with ties broken by the smaller id.
        A query's own id is excluded from its results. Rows are deduplicated on id and vector. If an
        id has several vectors, each is a candidate, and as queries they share one result list.
        """
        if not self._length:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self._length
        )
        assigned_queries = materialize(
            self._in_own_part(self._in_own_cell(valid_queries))
        )
        unbounded_queries = assigned_queries.withColumn("floor", F.lit(-math.inf))
        initial_results = materialize(
            self._search_parts(unbounded_queries, k, block_queries)
        )

        min_score = F.when(F.count("*") >= k, F.min("score")).alias("floor")
        min_scores = initial_results.groupBy(F.col("query_id").alias("vec_id")).agg(
            min_score
        )
        bounded_queries = assigned_queries.join(min_scores, "vec_id", "left").fillna(
            -math.inf, "floor"
        )
        additional_results = self._search_parts(
            self._in_parts_within_reach(bounded_queries), k, block_queries
        )

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = initial_results.union(additional_results).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked.filter(F.col("rank") <= k)
