import random

import pytest

from hexmill.llm import queries
from hexmill.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    apply_random_edits,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_data_dir, executed_plans


def deduplicate_lines_brute_force(rows, threshold_percent=80):
    """Deduplicate lines by checking each line's Jaccard similarity to every earlier line."""
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        unique_lines = []
        for line in lines:
            tokens = set(line.lower().encode().split())
            if not any(
                100 * len(tokens & other) >= threshold_percent * len(tokens | other)
                for other in seen_token_sets
            ):
                unique_lines.append(line)
            seen_token_sets += [tokens] if tokens else []
        results[doc_id, text] = (
            len(lines),
            len(lines) - len(unique_lines),
            text and "\n".join(unique_lines),
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in rows]


def test_query_matches_brute_force_without_python_udfs(spark):
    data_dir = get_data_dir("sf0.001")
    expected = deduplicate_lines_brute_force(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    with executed_plans(spark) as plans:
        assert_rows_equal(queries.deduplicated_lines(spark, data_dir), expected)
    assert not [plan for plan in plans if "Python" in plan or "InArrow" in plan]


@pytest.mark.parametrize("percent", [80, 55])
def test_handles_edge_cases_and_lines_near_threshold(spark, no_broadcasts, percent):
    rng = random.Random(percent)
    originals = [
        generate_text(size, size) for size in (1, 2, 4, 5, 9, 10, 20, 45, 130, 400)
    ]

    def generate_line(seed):
        if seed % 3 == 0:
            return " ".join(generate_words(rng.randint(3, 12), seed, vocabulary=14))
        original = rng.choice(originals)
        return apply_random_edits(
            original, rng.randint(0, 1 + len(original) // 30), seed
        )

    rows = make_edge_case_rows() + [
        (n, "\n".join(generate_line(5 * n + i) for i in range(5)))
        for n in range(100, 200)
    ]
    assert_rows_equal(
        dedup_lines(create_corpus_df(spark, rows), percent / 100),
        deduplicate_lines_brute_force(rows, percent),
    )


def test_drop_duplicate_lines_keeps_columns_and_blank_lines_and_drops_emptied_documents(
    spark,
):
    rows = [
        (1, "a b c d\n\nother\n\nD\tC B A"),
        (2, "a b c d e\n"),
        (3, "b c d e f a\nnew"),
        (4, None),
    ]
    result = drop_duplicate_lines(create_corpus_df(spark, rows))
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [(1, "a b c d\n\nother\n"), (3, "new"), (4, None)]
    assert_rows_equal(
        result, [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected]
    )


def test_handles_empty_corpus(spark):
    assert_rows_equal(dedup_lines(create_corpus_df(spark, [])), [])
