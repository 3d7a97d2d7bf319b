"""Store a tokenized corpus as wavelet matrices that support both decoding and search.

The token ids of all documents form one sequence in ascending doc_id order, with an end id after
each document. The sequence is split into shards at document boundaries. Each shard is a single-row,
zstd-compressed Parquet file holding its bit planes and its documents' ids and lengths. Files are
written through Spark's output committer, so a store works on any file system and task retries do
not produce duplicates.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from hexmill.llm.corpus import document_id, sanitized_text
from hexmill.llm.fragments import FragmentEncoder
from hexmill.llm.vocabularies import is_word_bpe, read_tokenizer_json
from hexmill.llm.wavelet import WaveletMatrix, build_planes

# ``part`` is the partition written by one task; ``offset`` is the shard's token offset within it.
SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, planes binary"
)

_PART_BYTES = 128 << 20
_MAX_PARTS = 1_000_000
_SLICE_BYTES = 4 << 20

# Hangul jamo and some non-BMP letters compose with adjacent characters during normalization.
_COMPOSING_CODEPOINT_RANGES = (range(0x1100, 0x1200), range(0x10000, 0x110000))


class _NormalizationTable(dict):
    """A ``str.translate`` table mapping letters to their normalized word-BPE input.

    Non-letters, and letters that split a word or may compose with a neighbour, map to a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(f"a{chr(code)}a")
        (word, _), *extra_words = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        is_letter = chr(code).isalpha() and not extra_words
        self[code] = (
            word[1:-1]
            if is_letter
            and not any(
                code in code_range for code_range in _COMPOSING_CODEPOINT_RANGES
            )
            else " "
        )
        return self[code]


def _build_library_encoder(
    tokenizer_json: str, use_fragments: bool
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    use_fast_path = use_fragments and not any(
        token.content.isalpha() for token in added_tokens
    )
    normalization_table = _NormalizationTable(tokenizer)

    def encode(text: str) -> list[int]:
        # Normalization and pre-tokenization cost more than the merges, so cache them per character.
        if use_fast_path and " " not in (
            word := text.lstrip(" \n").translate(normalization_table)
        ):
            return [token.id for token in tokenize_word(word)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_batch(texts: list[str]) -> pa.Array:
        ids = list(map(encode, texts))
        lengths = np.fromiter(map(len, ids), int)
        return to_list_array(
            lengths_to_offsets(lengths), np.fromiter(chain.from_iterable(ids), np.int32)
        )

    if use_fragments:
        return FragmentEncoder(encode_batch).encode
    return lambda texts: encode_batch(texts.to_pylist())


def _batch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in slice_batches(batches, "ids", shard_tokens):
        buffer.append(batch)
        num_tokens += len(batch) + len(batch["ids"].flatten())
        if num_tokens >= shard_tokens:
            shard = pa.concat_batches(buffer)
            buffer = []
            num_tokens = 0
            yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenStore:
    """Encode each row's full text with the tokenizers library and write a new store to ``path``.

    Null or empty text produces only the end id. Rows with a null id sort last. Rows sharing an id
    are all written, ordered by the hash of their text. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    use_fragments = is_word_bpe(json.loads(tokenizer_json))
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_library_encoder(tokenizer_broadcast.value, use_fragments)
        encoded_batches = (
            pa.record_batch({"doc_id": batch["doc_id"], "ids": encode(batch["text"])})
            for batch in slice_batches(batches, "text", _SLICE_BYTES)
        )
        offset = 0
        for shard in _batch_into_shards(encoded_batches, shard_tokens):
            lengths = shard["ids"].value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                shard["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array([0, len(shard)], shard["doc_id"]),
                    "doc_lengths": to_list_array([0, len(shard)], lengths + 1),
                    "planes": [build_planes(ids).tobytes()],
                }
            )
            offset += len(ids)

    texts_df = documents.select(document_id(), sanitized_text())
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _SLICE_BYTES)
    )
    num_partitions = min(
        max(math.ceil(total_bytes / _PART_BYTES), min_partitions), _MAX_PARTS
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards_df = sorted_df.mapInArrow(encode_partition, SHARD_SCHEMA)
    shards_df.write.option("maxRecordsPerFile", 1).parquet(path, compression="zstd")
    return TokenStore(spark, path)


class _Shard:
    """Executor-side view of a single shard file."""

    def __init__(self, row: pa.RecordBatch):
        self.start = row["start"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.doc_offsets = lengths_to_offsets(row["doc_lengths"].flatten().to_numpy())
        self.matrix = WaveletMatrix(
            row["planes"][0].as_py(), row["n_tokens"][0].as_py()
        )

    def documents(self) -> dict:
        starts = self.start + self.doc_offsets[:-1]
        lengths = np.diff(self.doc_offsets)
        return {"doc_id": self.doc_ids, "start": starts, "n_tokens": lengths}

    def located(self, local_positions: np.ndarray) -> dict:
        doc_indices = self.doc_offsets.searchsorted(local_positions, side="right") - 1
        return {
            "position": self.start + local_positions,
            "doc_id": self.doc_ids.take(doc_indices),
        }


def _query_shards(
    shards_df: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.record_batch(query_fn(_Shard(batch.slice(row, 1))))

    return shards_df.mapInArrow(query_partition, schema)


class TokenStore:
    """Reader for the store at ``path``. Positions and starts are global token offsets."""

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(path)
        part_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        # Safe to broadcast: there is one row per write task, so at most _MAX_PARTS rows.
        part_offsets_df = F.broadcast(
            part_sizes_df.select("part", part_offset.alias("before"))
        )
        self._shards = shards_df.join(part_offsets_df, "part").withColumn(
            "start", F.col("before") + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each document as (doc_id, start, n_tokens, token_ids), including the end id."""

        def decode_documents(shard: _Shard) -> dict:
            ids = shard.matrix.decode().astype(np.int32)
            return shard.documents() | {
                "token_ids": to_list_array(shard.doc_offsets, ids)
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids array<int>"
        return _query_shards(self._shards, decode_documents, schema)

    def packed_documents(self) -> DataFrame:
        """Like :meth:`documents`, with the ids ``packed`` as little-endian 32-bit integers."""

        def pack_documents(shard: _Shard) -> dict:
            ids = shard.matrix.decode().astype("<u4")
            return shard.documents() | {
                "packed": to_binary_array(shard.doc_offsets, ids)
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, packed binary"
        return _query_shards(self._shards, pack_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Decode only the tokens in ``[start, stop)``, returning (position, doc_id, token_id)."""

        def decode_range(shard: _Shard) -> dict:
            local_positions = np.arange(
                *np.clip(
                    [start - shard.start, stop - shard.start], 0, shard.doc_offsets[-1]
                )
            )
            return shard.located(local_positions) | {
                "token_id": shard.matrix.access(local_positions)
            }

        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        shards_df = self._shards.filter(overlaps_range)
        # Filter on a stored column so predicate pushdown can skip files using footer statistics.
        min_part, max_part = shards_df.agg(F.min("part"), F.max("part")).first()
        shards_df = shards_df.filter(
            F.col("part").between(F.lit(min_part), F.lit(max_part))
        )
        return _query_shards(
            shards_df, decode_range, "position bigint, doc_id bigint, token_id int"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return (token_id, occurrences) for each id, using two rank queries per bit plane."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(shard: _Shard) -> dict:
            counts = pa.array(map(shard.matrix.count, unique_ids), pa.int64())
            return {"token_id": pa.array(unique_ids, pa.int32()), "occurrences": counts}

        shard_counts_df = _query_shards(
            self._shards, count_occurrences, "token_id int, occurrences bigint"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return (position, doc_id) per occurrence, each using one select query per bit plane."""

        def find_occurrences(shard: _Shard) -> dict:
            return shard.located(shard.matrix.occurrences(token_id))

        return _query_shards(
            self._shards, find_occurrences, "position bigint, doc_id bigint"
        )
