import random

import pytest
import regex
import xxhash

from hexmill.llm import decontamination, queries
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, executed_plans, create_df, collect_rows


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def extract_shingles(words):
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def compute_simhash(words):
    hashes = [xxhash.xxh64_intdigest(word, seed=42) for word in words]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(words)) << bit for bit in range(60)
    )


def find_matches_brute_force(rows, items, radius):
    """Yield the best match per document and benchmark item by checking every item-length window."""
    items = [
        (item_id, tokenize_words(text), extract_shingles(tokenize_words(text)))
        for item_id, text in set(items)
    ]
    for doc_id, text in set(rows):
        words = tokenize_words(text)
        doc_shingles = extract_shingles(words)
        for item_id, item_words, item_shingles in (
            item for item in items if item[2] & doc_shingles
        ):
            matches = []
            for start in range(len(words) - len(item_words) + 1):
                window = words[start : start + len(item_words)]
                window_shingles = extract_shingles(window)
                similarity = len("".join(window_shingles & item_shingles)) / len(
                    "".join(window_shingles | item_shingles)
                )
                if similarity >= 0.8:
                    distance = (
                        compute_simhash(window) ^ compute_simhash(item_words)
                    ).bit_count()
                    matches += (
                        [(similarity, -start, distance)] if distance <= radius else []
                    )
            if matches:
                similarity, negated_start, distance = max(matches)
                yield doc_id, item_id, -negated_start, len(
                    item_words
                ), similarity, distance


def test_query_matches_brute_force_at_max_radius_without_python_udfs(
    spark, data_dir, sample_documents
):
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    matches = list(find_matches_brute_force(sample_documents, items, radius=60))

    def summarize_matches(doc_id):
        similarities = [match[4] for match in matches if match[0] == doc_id]
        return (
            doc_id,
            bool(similarities),
            len(similarities),
            max(similarities, default=0.0),
        )

    with executed_plans(spark) as plans:
        result = queries.benchmark_contamination(spark, data_dir)
        assert_rows_equal(
            result, [summarize_matches(doc_id) for doc_id, _ in sample_documents]
        )
    assert matches and not [
        plan for plan in plans if "Python" in plan or "InArrow" in plan
    ]


@pytest.mark.parametrize("radius", [14, 5])
def test_finds_all_matches_within_hamming_radius(spark, no_broadcasts, radius):
    rng = random.Random(0)
    items = [
        (size, generate_text(size, 500 + size)) for size in (5, 6, 14, 40, 41, 75, 90)
    ]
    rows = make_edge_case_rows()
    for doc_id in range(100, 220):
        leaked_texts = [
            apply_random_edits(text, rng.choice([0, 1, 1, 2]), doc_id)
            for _, text in rng.sample(items, 2)
        ]
        rows += [
            (
                doc_id,
                f"{generate_text(doc_id * 7 % 200, doc_id)} {leaked_texts[0].upper()},\n{leaked_texts[1]}",
            )
        ] * (1 + doc_id % 2)
    items += [
        (None, make_edge_case_rows()[2][1]),
        (1, None),
        (2, "too short"),
        items[3],
        (7, items[3][1]),
    ]
    expected = list(find_matches_brute_force(rows, items, radius))
    assert len(expected) > 80 and any(match[5] >= 5 for match in expected)
    result = decontamination.find_benchmark_matches(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items), radius=radius
    )
    assert_rows_equal(result, expected)


def test_drop_contaminated_keeps_clean_documents_and_all_columns(spark):
    item = generate_text(30, 1)
    rows = [
        (1, item),
        (2, f"{generate_text(9, 2)} {item}"),
        (3, item[: len(item) // 2]),
        (4, None),
    ]
    result = decontamination.drop_contaminated(
        create_corpus_df(spark, rows), create_benchmark_df(spark, [(1, item)])
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sorted(row[0] for row in collect_rows(result)) == [3, 4]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(9, 1))]), ([(1, generate_text(9, 1))], [])],
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = decontamination.summarize_contamination(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows_equal(result, [(doc_id, False, 0, 0.0) for doc_id, _ in rows])
