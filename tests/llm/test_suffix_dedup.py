import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexmill.llm import queries
from hexmill.llm.suffix_dedup import remove_repeated_substrings
from hexmill.llm.suffix_runs import front_code, merge_runs
from tests.llm.samples import (
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_data_dir


def deduplicate_substrings_brute_force(rows, length=50):
    """Index every substring of `length` bytes and remove those seen in an earlier document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[offset : offset + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab\0", min_size=4, max_size=4), min_size=1), max_size=11)
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(runs):
    runs = [sorted(suffix.encode() for suffix in run) for run in runs]
    matrices = [np.frombuffer(b"".join(run), np.uint8).reshape(-1, 4) for run in runs]
    encoded_runs = [
        tuple(map(bytes, front_code(matrix, np.array([0])))) for matrix in matrices
    ]
    order, lcp_lengths = merge_runs(encoded_runs, 4)
    suffixes = sum(runs, [])
    merged = [suffixes[i] for i in order]
    assert sorted(order) == list(range(len(suffixes))) and merged == sorted(suffixes)
    assert list(lcp_lengths) == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in deduplicate_substrings_brute_force(
            rows
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.repeated_substrings(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("length", "shard_bytes", "common_seed"),
    [(50, 4 << 20, 20_000), (50, 9000, 4), (17, 9000, 30)],
)
def test_handles_edge_cases_near_duplicates_and_frequent_passage(
    spark, length, shard_bytes, common_seed
):
    rng = random.Random(0)
    passage = generate_text(40, 7)
    rows = make_edge_case_rows() + [
        (doc_id, apply_random_edits(passage, doc_id % 6, doc_id))
        for doc_id in range(100, 160)
    ]
    for doc_id in range(200, 260):
        substring = passage[rng.randrange(30) :][: rng.randint(length - 2, length + 3)]
        rows.append(
            (
                doc_id,
                "".join(rng.choices("a\0", [9, 1], k=90))
                + substring
                + generate_text(3, doc_id),
            )
        )
    result = remove_repeated_substrings(
        create_corpus_df(spark, rows), length, shard_bytes, common_seed
    )
    assert_rows_equal(result, list(deduplicate_substrings_brute_force(rows, length)))


def test_matches_do_not_cross_document_boundaries(spark):
    first, second = "0123456789" * 3, "abcdefghij" * 3
    rows = [
        (1, first),
        (2, second),
        (3, first + second),
        (4, first + second),
        (5, first + second),
    ]
    result = remove_repeated_substrings(create_corpus_df(spark, rows)).select(
        "doc_id", "spans"
    )
    full_text_spans = [{"start": 0, "stop": 60}]
    assert_rows_equal(
        result, [(1, []), (2, []), (3, []), (4, full_text_spans), (5, full_text_spans)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_handles_empty_corpus_and_null_or_short_text(spark, rows):
    assert_rows_equal(
        remove_repeated_substrings(create_corpus_df(spark, rows)),
        list(deduplicate_substrings_brute_force(rows)),
    )
