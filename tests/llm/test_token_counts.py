import random

import pytest
from tokenizers import Tokenizer

from hexmill.llm import queries
from hexmill.llm.token_counts import count_tokens
from hexmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import create_corpus_df, make_edge_case_rows
from tests.support import assert_rows_equal


def get_reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE_FILE))
    texts = [text or "" for _, text in rows]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (doc_id, len(text.encode()), len(encoding))
        for (doc_id, _), text, encoding in zip(rows, texts, encodings)
    ]


def run_count_tokens(spark, rows, **options):
    return count_tokens(
        create_corpus_df(spark, rows),
        resolve_tokenizer_path(queries.WORD_BPE_FILE),
        **options,
    )


def test_query_matches_reference_tokenizer(spark, data_dir, sample_documents):
    expected = [
        (*row, row[2] > 2048) for row in get_reference_token_counts(sample_documents)
    ]
    assert {row[3] for row in expected} == {True, False}
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)


@pytest.mark.parametrize("chunk_bytes", [3, 37, 256])
def test_edge_case_counts_are_independent_of_chunk_boundaries(spark, chunk_bytes):
    rng = random.Random(0)
    fragments = [*"''strevlmdA !.7é\n", "\u0301", "İ", "ing", "tion", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=50)) for _ in range(500)]
    rows = make_edge_case_rows() + list(enumerate(random_texts, 100))
    assert_rows_equal(
        run_count_tokens(spark, rows, chunk_bytes=chunk_bytes),
        get_reference_token_counts(rows),
    )


def test_unicode_counts_match_reference_tokenizer(spark):
    characters = [
        chr(code) for code in range(0, 0x20000, 13) if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (
            start,
            "".join(
                f"a{character}{character}!"
                for character in characters[start : start + 50]
            ),
        )
        for start in range(0, len(characters), 50)
    ]
    assert_rows_equal(run_count_tokens(spark, rows), get_reference_token_counts(rows))


def test_handles_empty_corpus(spark):
    assert_rows_equal(run_count_tokens(spark, []), [])


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            create_corpus_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )
