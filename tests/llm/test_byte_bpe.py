import base64
import random
from hashlib import sha256

import pytest
import tiktoken

from hexmill.llm import byte_bpe, queries
from hexmill.llm.vocabularies import (
    BYTE_BPE_PATTERN,
    read_ranked_tokens,
    resolve_tokenizer_path,
)
from tests.llm.samples import create_corpus_df, make_edge_case_rows
from tests.support import assert_rows_equal, create_df

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_reference_encoder(name, pattern=BYTE_BPE_PATTERN):
    ranks = {
        token: rank
        for rank, token in enumerate(read_ranked_tokens(resolve_tokenizer_path(name)))
    }
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_query_matches_tiktoken_and_round_trips(spark, data_dir, sample_documents):
    encode = load_reference_encoder(BPE_RANKS_FILE)

    def build_expected_row(doc_id, text):
        token_ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        )
        return (doc_id, len(token_ids), *digests)

    result_df = queries.byte_bpe_round_trip(spark, data_dir)
    assert_rows_equal(result_df, [build_expected_row(*row) for row in sample_documents])


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_edge_cases_and_random_strings(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aas' \n\t.,1é   \x85", k=60)) for _ in range(400)
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts, 100))
    path = resolve_tokenizer_path(name)
    encode = load_reference_encoder(name)
    result_df = byte_bpe.decode(
        byte_bpe.encode(create_corpus_df(spark, rows), path), path
    )
    assert_rows_equal(
        result_df,
        [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_unicode_pretokenization_matches_tiktoken(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # The preceding character determines whether the apostrophe starts a pre-token and can
    # therefore merge with the "s".
    rows = [
        (
            start,
            "".join(f"{character}'s" for character in characters[start : start + 512]),
        )
        for start in range(0, len(characters), 512)
    ]
    encode = load_reference_encoder(BPE_RANKS_FILE)
    token_ids_by_doc = dict(
        byte_bpe.encode(
            create_corpus_df(spark, rows), resolve_tokenizer_path(BPE_RANKS_FILE)
        ).collect()
    )
    assert [
        start for start, text in rows if token_ids_by_doc[start] != encode(text)
    ] == []


def test_encodes_with_custom_pattern(spark):
    rows = [(1, "one two. three\nfour")]
    pattern = r"[^\n]+|\n"
    result_df = byte_bpe.encode(
        create_corpus_df(spark, rows), resolve_tokenizer_path(BPE_RANKS_FILE), pattern
    )
    assert_rows_equal(
        result_df, [(1, load_reference_encoder(BPE_RANKS_FILE, pattern)(rows[0][1]))]
    )


def test_unknown_ids_decode_to_the_replacement_character(spark):
    token_ids = [64, None, -1, 60_000]
    encoded_df = create_df(
        spark, "doc_id bigint, token_ids array<int>", [(1, token_ids), (2, None)]
    )
    result_df = byte_bpe.decode(encoded_df, resolve_tokenizer_path(BPE_RANKS_FILE))
    assert_rows_equal(
        result_df, [(1, token_ids, "a\ufffd\ufffd\ufffd".encode()), (2, [], b"")]
    )


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(BPE_RANKS_FILE)
    assert_rows_equal(
        byte_bpe.decode(byte_bpe.encode(create_corpus_df(spark, []), path), path), []
    )


def test_rejects_vocabulary_with_token_unreachable_by_merges(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    with pytest.raises(ValueError, match="no merge"):
        byte_bpe.encode(create_corpus_df(spark, []), str(tmp_path / "ranks"))
