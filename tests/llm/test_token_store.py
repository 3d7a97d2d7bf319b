import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hexmill.llm import queries
from hexmill.llm.token_store import _build_library_encoder, write_tokens
from hexmill.llm.vocabularies import resolve_tokenizer_path
from hexmill.llm.wavelet import WaveletMatrix, build_planes
from tests.llm.samples import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows


def get_reference_token_ids(rows, tokenizer_file=queries.WORD_BPE_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, (*encoding.ids, 1)) for (doc_id, _), encoding in zip(rows, encodings)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 200_000), max_size=200),
    st.integers(-1, 8),
)
def test_wavelet_matrix_queries_match_original_sequence(sequence, token):
    ids = np.array(sequence, np.int32)
    matrix = WaveletMatrix(build_planes(ids).tobytes(), len(ids))
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == sequence
    )
    assert matrix.count(token) == sequence.count(token)
    assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_long_sequence_round_trips_within_memory_budget():
    ids = np.random.default_rng(0).integers(0, 3000, 1_000_003, np.int32)
    ids[70_000] = 49_000
    tracemalloc.start()
    try:
        matrix = WaveletMatrix(build_planes(ids).tobytes(), len(ids))
        decoded = matrix.decode()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * len(ids)
    assert np.array_equal(decoded, ids)
    assert np.array_equal(matrix.access(np.arange(0, len(ids), 997)), ids[::997])
    assert matrix.occurrences(49_000).tolist() == [70_000]


def test_alphabetic_words_use_bpe_fast_path(monkeypatch):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE_FILE))
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        "hexmill.llm.token_store.Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )
    text = "Plain  WORDS\nunwordlike café it's b4"
    ids = _build_library_encoder(tokenizer.to_str(), True)(pa.array([text]))
    assert ids.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]
    assert [call.args[0] for call in tokenizer_spy.encode.call_args_list] == [
        " it's",
        " b4",
    ]


def test_unicode_words_match_reference_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE_FILE))
    characters = (chr(code) for code in range(0x10500) if not 0xD800 <= code < 0xE000)
    texts = [f"{char}E{char}{char} \uac00{char}" for char in characters]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        _build_library_encoder(tokenizer.to_str(), True)(pa.array(texts)).to_pylist()
        == expected
    )


def test_matches_alphabetic_special_token_inside_word():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE_FILE))
    tokenizer.add_special_tokens(["STOP"])
    text = "nonSTOPping STOP stop"
    ids = _build_library_encoder(tokenizer.to_str(), True)(pa.array([text]))
    assert ids.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_query_matches_reference_tokenizer(spark, data_dir, sample_documents):
    encoded = get_reference_token_ids(sorted(sample_documents))
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert_rows_equal(queries.stored_tokens(spark, data_dir), expected)


@pytest.mark.parametrize("name", [queries.WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, output, name):
    store = write_tokens(
        create_corpus_df(spark, make_edge_case_rows()),
        output,
        resolve_tokenizer_path(name),
        1,
        500,
    )
    doc_ids, starts, lengths, ids = zip(
        *collect_rows(store.documents().orderBy("start"))
    )
    assert Counter(zip(doc_ids, map(tuple, ids))) == Counter(
        get_reference_token_ids(make_edge_case_rows(), name)
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(lengths)][:-1]


def test_lookups_across_parts_and_shards(spark, output, monkeypatch):
    monkeypatch.setattr("hexmill.llm.token_store._PART_BYTES", 5000)
    rows = [(doc_id, generate_text(50, doc_id)) for doc_id in range(40)]
    store = write_tokens(
        create_corpus_df(spark, rows),
        output,
        resolve_tokenizer_path(queries.WORD_BPE_FILE),
        1,
        400,
    )
    assert len(list(Path(output).glob("*.zstd.parquet"))) > 8
    flat_tokens = [
        (doc_id, token)
        for doc_id, ids in get_reference_token_ids(rows)
        for token in ids
    ]
    indexed_tokens = [(position, *entry) for position, entry in enumerate(flat_tokens)]
    counts = Counter(token for _, token in flat_tokens)
    top_token = counts.most_common(1)[0][0]

    assert_rows_equal(store.tokens(900, 3100), indexed_tokens[900:3100])
    assert_rows_equal(store.tokens(len(flat_tokens), len(flat_tokens) + 5), [])
    assert_rows_equal(
        store.counts([1, top_token, 70_000]),
        [(1, 40), (top_token, counts[top_token]), (70_000, 0)],
    )
    assert_rows_equal(
        store.occurrences(top_token),
        [row[:2] for row in indexed_tokens if row[2] == top_token],
    )


def test_handles_empty_corpus(spark, output):
    store = write_tokens(
        create_corpus_df(spark, []),
        output,
        resolve_tokenizer_path(queries.WORD_BPE_FILE),
        1,
    )
    assert_rows_equal(store.documents(), [])
