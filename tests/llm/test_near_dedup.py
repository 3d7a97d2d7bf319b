from collections import Counter, defaultdict

import numpy as np
import pytest

from hexmill.llm import near_dedup, queries
from hexmill.llm.minhash import SignatureScheme
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def cluster_duplicates_brute_force(rows, shingle_size, threshold_percent):
    """Link documents by exact shingle Jaccard similarity, then find the connected components."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    adjacency = defaultdict(list)
    for row_idx, (_, text) in enumerate(rows):
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for other_idx, overlap in Counter(
            other_idx for shingle in shingles for other_idx in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_idx]) - overlap
            ):
                adjacency[row_idx].append(other_idx)
                adjacency[other_idx].append(row_idx)
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
        shingle_sets.append(shingles)
    for row_idx, (doc_id, _) in enumerate(rows):
        visited = [row_idx]
        for node in visited:
            visited += set(adjacency[node]) - set(visited)
        component = min({rows[node][0] for node in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[row_idx]), component, doc_id == component


def test_query_matches_exact_similarity_join(spark, data_dir, sample_documents):
    expected = list(cluster_duplicates_brute_force(sample_documents, 3, 85))
    assert sum(not row[3] for row in expected) > len(expected) - len(
        {row[1] for row in sample_documents}
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("width", "percent", "block_texts"), [(3, 85, 12), (5, 80, 512)]
)
def test_handles_edge_cases_transitive_chains_and_sparse_clusters(
    spark, no_broadcasts, width, percent, block_texts
):
    rows, original, chain_text = (
        make_edge_case_rows(),
        generate_text(150, 8),
        generate_text(100, 9),
    )
    rows += [(1000 - n, apply_random_edits(original, n % 7, n)) for n in range(90)]
    rows += [
        (2000 + n * 7 % 25, chain_text := apply_random_edits(chain_text, 1, n))
        for n in range(25)
    ]
    rows += [
        (50, "Two words"),
        (51, " two\tWORDS\n"),
        (52, "words two"),
        (53, "É a"),
        (54, "é a"),
    ]
    result = near_dedup.find_near_duplicates(
        create_corpus_df(spark, rows), width, percent / 100, block_texts=block_texts
    )
    assert_rows_equal(
        result, list(cluster_duplicates_brute_force(rows, width, percent))
    )


def test_signatures_at_radius_are_candidates_regardless_of_mismatch_positions(spark):
    scheme = SignatureScheme.choose(3, 0.85, 1e-5)
    rng = np.random.default_rng(0)
    symbols = np.zeros((scheme.chunks, 2, scheme.chunks, 8), np.uint8)
    for single_mismatch_chunk, pair in enumerate(symbols):
        pair[..., : scheme.chunk_symbols] = rng.integers(
            256, size=(scheme.chunks, scheme.chunk_symbols)
        )
        for chunk in range(scheme.chunks):
            pair[
                1,
                chunk,
                rng.choice(
                    scheme.chunk_symbols,
                    2 - (chunk == single_mismatch_chunk),
                    replace=False,
                ),
            ] ^= 0x81
        assert (pair[0] != pair[1]).sum() == scheme.radius
    signatures = symbols.view("<i8").reshape(-1, scheme.chunks).tolist()
    nodes = create_df(
        spark, "node bigint, signature array<bigint>", list(enumerate(signatures))
    )
    assert_rows_equal(
        near_dedup._build_candidate_groups(nodes, scheme),
        [(n, n + 1) for n in range(0, len(signatures), 2)],
    )


def test_drop_near_duplicates_keeps_lowest_id_per_cluster_and_all_columns(spark):
    text = generate_text(200, 1)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, generate_text(200, 2)),
        (8, ""),
        (9, ""),
    ]
    result = near_dedup.drop_near_duplicates(create_corpus_df(spark, rows))
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sorted(row[0] for row in collect_rows(result)) == [3, 5, 8, 9]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_words(spark, rows):
    assert_rows_equal(
        near_dedup.find_near_duplicates(create_corpus_df(spark, rows)),
        list(cluster_duplicates_brute_force(rows, 5, 80)),
    )
