import math

import numpy as np
import pytest

from hexmill.llm import queries
from hexmill.llm.kdtree import chi_square_quantile
from hexmill.llm.neighbours import NeighbourIndex
from tests.llm.samples import read_table_rows
from tests.support import assert_rows_equal, get_data_dir, create_df, collect_rows


def create_embeddings_df(spark, rows):
    df = create_df(spark, "vec_id bigint, embedding array<double>", rows)
    return df.selectExpr(
        "*", "'extra' AS cell", "'extra' AS vector", "'extra' AS score"
    )


def compute_recall(result, rows, query_ids):
    """Validate ranks and scores, then return recall@5 against an exact cosine search."""
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    neighbours, hits = sorted(collect_rows(result)), 0
    for query_id in query_ids:
        cosines = {
            vec_id: unit_vectors[query_id] @ vector
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        }
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx([cosines[vec_id] for vec_id in ids], abs=1e-12)
        hits += len(set(ids) & set(sorted(cosines, key=cosines.get)[-5:]))
    assert len(neighbours) == 5 * len(query_ids)
    return hits / len(neighbours)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_query_has_high_recall(spark):
    data_dir = get_data_dir("sf0.1")
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert (
        compute_recall(queries.nearest_neighbours(spark, data_dir), rows, query_ids)
        >= 0.95
    )


def test_high_recall_on_clustered_vectors_across_cells_and_blocks(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 20)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(1500, 20)
    )
    rows = list(enumerate(points.tolist()))
    index = NeighbourIndex(
        create_embeddings_df(spark, rows), cell_rows=100, sample_rows=300
    )
    result = index.search(create_embeddings_df(spark, rows[::10]), block_queries=8)
    assert compute_recall(result, rows, range(0, 1500, 10)) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    rows = [(n, [0.1, 0.7, 0.3] if n % 3 else [1.0, n, -2.0]) for n in range(600)]
    result = NeighbourIndex(create_embeddings_df(spark, rows), cell_rows=40).search(
        create_embeddings_df(spark, rows[2:3])
    )
    assert_rows_equal(
        result, [(2, rank, n, 1.0) for rank, n in enumerate([1, 4, 5, 7, 8], 1)]
    )


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [-1e-300, 0.0]),
    ]
    df = create_embeddings_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    assert_rows_equal(
        NeighbourIndex(df).search(df), [*expected, (3, 1, 2, -0.6), (3, 2, 1, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_rows_when_no_neighbours_exist(spark, rows):
    assert_rows_equal(
        NeighbourIndex(create_embeddings_df(spark, rows)).search(
            create_embeddings_df(spark, rows)
        ),
        [],
    )
