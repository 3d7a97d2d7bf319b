"""Byte-level BPE tokenization with merges vectorized across words.

Each task combines the distinct words in its partition into one linked list of symbols. An inverted
index tracks the positions of each mergeable pair. Merges are applied in rank order, each to all its
positions in one step, and only the adjacent pairs are reindexed. Words are encoded independently,
so no shuffle is needed. The output matches tiktoken.
"""

from __future__ import annotations

import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    get_segment_positions,
    slice_batches,
)
from hexmill.llm.corpus import document_id, select_texts
from hexmill.llm.fragments import FragmentEncoder
from hexmill.llm.vocabularies import BYTE_BPE_PATTERN, read_ranked_tokens

_PartitionMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 18
_SENTINEL = -1


@lru_cache(maxsize=4)
def _load_merge_rules(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's token id and a (left id, right id, merged id) row per multi-byte token.

    Rank files don't list merges, so each token's pair is recovered by applying lower-ranked merges
    to its bytes.
    """
    ranks = {token: rank for rank, token in enumerate(read_ranked_tokens(path))}
    rules = []
    for token, rank in ranks.items():
        parts = [token[pos : pos + 1] for pos in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            pos = pair_ranks.index(min(pair_ranks))
            if pair_ranks[pos] >= rank:
                raise ValueError(
                    f"Token {rank} of {path} is no merge of two earlier tokens"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            rules.append((ranks[parts[0]], ranks[parts[1]], rank))
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]
    return np.array(byte_ids, np.int32), np.array(rules, np.int64).reshape(-1, 3)


@lru_cache(maxsize=1)
def _get_newer_unicode_chars() -> frozenset[str]:
    """Return letters and digits that tiktoken's older Unicode tables treat as non-alphanumeric."""
    pattern = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = "".join(regex.findall(f"{pattern}+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alnum_chars) - set(
        encoding.decode(encoding.encode_ordinary(alnum_chars))
    )


def _pretokenize(
    strings: list[str], pattern: str, masked_chars: frozenset[str]
) -> list[list[str]]:
    """Return the pattern's matches in each string, treating ``masked_chars`` as non-alphanumeric."""
    splitter = regex.compile(pattern)
    present_chars = masked_chars.intersection("".join(strings))
    if not present_chars:
        return list(map(splitter.findall, strings))
    mask_table = dict.fromkeys(map(ord, present_chars), "\N{REPLACEMENT CHARACTER}")
    return [
        [
            string[slice(*match.span())]
            for match in splitter.finditer(string.translate(mask_table))
        ]
        for string in strings
    ]


class BpeMerger:
    """Applies a vocabulary's merge rules to a batch of words."""

    def __init__(self, byte_ids: np.ndarray, rules: np.ndarray):
        self._byte_ids = byte_ids
        self._ranks_in_order = rules[:, 2].tolist()
        self._doubling = set(rules[rules[:, 0] == rules[:, 1], 2].tolist())
        pairs = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(rules[order, 2], _SENTINEL)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        positions = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[positions] == pairs, self._pair_ranks[positions], _SENTINEL
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning per-word offsets and a flat array of token ids."""
        offsets, data = flatten_bytes(words)
        symbols = np.insert(self._byte_ids[data], offsets, _SENTINEL)
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        pending_ranks = np.full(len(symbols), _SENTINEL, np.int32)
        positions_by_rank: dict[int, array] = defaultdict(lambda: array("i"))

        def index_pairs(positions: np.ndarray) -> None:
            pending_ranks[positions] = ranks = self._rank(
                symbols[positions], symbols[next_pos[positions]]
            )
            mergeable = ranks != _SENTINEL
            for rank, pos in zip(
                memoryview(ranks[mergeable]), memoryview(positions[mergeable])
            ):
                positions_by_rank[rank].append(pos)

        index_pairs(np.arange(len(symbols) - 1, dtype=np.int32))
        for rank in filter(positions_by_rank.__contains__, self._ranks_in_order):
            positions = np.frombuffer(positions_by_rank.pop(rank), np.int32)
            positions = positions[pending_ranks[positions] == rank]
            if not len(positions):
                continue
            if rank in self._doubling:
                positions = _select_non_overlapping_pairs(
                    np.unique(positions), next_pos
                )
            right_positions = next_pos[positions]
            symbols[positions] = rank
            symbols[right_positions] = pending_ranks[right_positions] = _SENTINEL
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            index_pairs(np.concatenate([prev_pos[positions], positions]))

        token_positions = np.flatnonzero(symbols != _SENTINEL)
        return (
            token_positions.searchsorted(offsets + np.arange(len(offsets))),
            symbols[token_positions],
        )


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select non-overlapping pairs from left to right in repeated-symbol runs such as 'aaaaa'."""
    run_starts = np.flatnonzero(
        np.append(True, next_pos[positions[:-1]] != positions[1:])
    )
    return positions[
        get_segment_positions(np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


def _build_encoder(
    spark: SparkSession, ranks_path: str, pattern: str
) -> _PartitionMapper:
    rules = spark.sparkContext.broadcast(_load_merge_rules(ranks_path))
    masked_chars = _get_newer_unicode_chars()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = BpeMerger(*rules.value)

        def encode_strings(strings: list[str]) -> pa.Array:
            words = _pretokenize(strings, pattern, masked_chars)
            row_offsets = lengths_to_offsets(np.fromiter(map(len, words), int))
            words = pa.array(chain.from_iterable(words), pa.large_string())
            offsets, token_ids = merger.encode(words)
            return to_list_array(offsets[row_offsets], token_ids)

        fragment_encoder = FragmentEncoder(encode_strings)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            # A custom pattern may match across fragment boundaries, so it needs the full text.
            if pattern == BYTE_BPE_PATTERN:
                token_ids = fragment_encoder.encode(batch["text"])
            else:
                token_ids = encode_strings(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return encode_partition


def _build_decoder(spark: SparkSession, ranks_path: str) -> _PartitionMapper:
    vocab = spark.sparkContext.broadcast(read_ranked_tokens(ranks_path))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown_id = len(vocab.value)
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        token_bytes = pa.array([*vocab.value, replacement], pa.large_binary())
        for batch in slice_batches(batches, "token_ids", _SLICE_TOKENS):
            token_id_lists = batch["token_ids"]
            token_ids = token_id_lists.flatten().fill_null(unknown_id).to_numpy()
            offsets, data = flatten_bytes(
                token_bytes.take(np.minimum(token_ids.view(np.uint32), unknown_id))
            )
            row_offsets = lengths_to_offsets(token_id_lists.value_lengths().to_numpy())
            yield batch.append_column(
                "decoded", to_binary_array(offsets[row_offsets], data)
            )

    return decode_partition


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = BYTE_BPE_PATTERN
) -> DataFrame:
    """Tokenize the full text of each row, returning doc_id and token_ids.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently.
    Special token strings are treated as ordinary text. Null or empty text produces no tokens, a
    null doc_id stays null, and duplicate rows are preserved.
    """
    encoder = _build_encoder(documents.sparkSession, ranks_path, pattern)
    return select_texts(documents).mapInArrow(encoder, _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ids to bytes, returning doc_id, token_ids and decoded.

    A null array is treated as empty. Null and out-of-vocabulary token ids decode to U+FFFD.
    """
    token_ids = (
        F.coalesce(F.col("token_ids"), F.array()).cast("array<int>").alias("token_ids")
    )
    decoder = _build_decoder(encoded_df.sparkSession, ranks_path)
    return encoded_df.select(document_id(), token_ids).mapInArrow(
        decoder, _DECODED_SCHEMA
    )


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = BYTE_BPE_PATTERN
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encoder = _build_encoder(documents.sparkSession, ranks_path, pattern)
    decoder = _build_decoder(documents.sparkSession, ranks_path)
    return select_texts(documents).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )
