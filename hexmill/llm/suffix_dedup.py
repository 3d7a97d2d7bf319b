"""Deduplicate substrings using a distributed merge sort of suffixes.

A byte is removed if it is covered by a substring of the minimum length that also occurs in a
document with a smaller id (following Lee et al., 2022). Documents are hash-partitioned into shards
of a few megabytes, and suffixes into the same number of buckets. One Spark plan runs five steps:

1. Each shard counts the seeds of its anchors (see ``suffix_anchors``) by hash.
2. Each bucket sums the counts and reports to the shards which seeds occur more than once.
3. Each shard sorts the suffixes at those anchors and sends one front-coded run to each bucket.
4. Each bucket merges its runs with a loser tree and finds duplicates from the longest common
   prefix (LCP) lengths.
5. Each shard removes the duplicate spans from its documents.

Hashes are used only for routing; duplicates are confirmed by comparing bytes. Two rules limit
bucket skew. Each shard deduplicates its suffixes locally, so even a passage found in a third of all
documents is sent only once per shard. Windows with a very frequent (hot) seed are partitioned by a
hash of their full content.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
)
from hexmill.llm.corpus import document_id
from hexmill.llm.suffix_anchors import ANCHOR_DTYPE, TextShard, seed_length
from hexmill.llm.suffix_runs import (
    common_prefix_lengths,
    front_code,
    merge_runs,
    argsort_rows,
)

_SPAN_DTYPE = np.dtype([("start", "<i4"), ("stop", "<i4")])

# Each row shuffled between steps is a message carrying arrays from a shard to a bucket, or back.
_ROUTING_SCHEMA = "sender bigint, receiver bigint"
_SEEDS_SCHEMA = f"{_ROUTING_SCHEMA}, seeds binary, counts binary"
_RUNS_SCHEMA = f"{_ROUTING_SCHEMA}, shared binary, tails binary, lefts binary, anchors binary, spans binary"
_SPANS_SCHEMA = f"{_ROUTING_SCHEMA}, spans binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,stop:bigint>>, kept binary"

_MAX_SEED_COUNT = np.iinfo(np.uint16).max
_MIN_SHARD_BYTES = 256 << 10


def _compress_segments(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Compress each segment between offsets, since Spark's shuffle compresses text poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    segments = (values[start:stop].tobytes() for start, stop in pairwise(offsets))
    return pa.array(map(compress, segments), pa.binary())


def _decompress_column(column: pa.ChunkedArray) -> list[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        b"" if payload is None else decompress(payload)
        for payload in column.to_pylist()
    ]


def _build_shuffle_messages(
    sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per run of equal receivers, holding its compressed segment of each array."""
    offsets = find_run_offsets(receivers)
    receiver_ids = receivers[offsets[:-1]].astype(np.int64)
    payloads = {
        name: _compress_segments(offsets, values) for name, values in columns.items()
    }
    return pa.table(
        {
            "sender": np.full(len(receiver_ids), sender),
            "receiver": receiver_ids,
            **payloads,
        }
    )


def _unpack_messages(
    messages: pa.Table, column: str, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated arrays of a message column and the sender of each element."""
    payloads = _decompress_column(messages[column])
    counts = np.fromiter(map(len, payloads), int) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        messages["sender"].to_numpy(), counts
    )


def _anchors_to_spans(anchors: np.ndarray) -> np.ndarray:
    spans = np.empty(len(anchors), _SPAN_DTYPE)
    spans["start"] = anchors["position"] - anchors["left"]
    spans["stop"] = anchors["position"] + anchors["right"]
    return spans


def _has_earlier_doc_in_group(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(groups) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids := np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[groups]


def _sort_and_dedup_locally(
    shard: TextShard, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort anchors by suffix and split off those duplicating an earlier document in the shard."""
    rows = np.column_stack([shard.contexts(anchors), anchors["left"], anchors["right"]])
    order = argsort_rows(rows)
    anchors = anchors[order]
    groups = np.cumsum(common_prefix_lengths(rows[order]) < rows.shape[1])
    is_duplicate = _has_earlier_doc_in_group(groups, anchors["doc_id"])
    return anchors[~is_duplicate], anchors[is_duplicate]


@dataclass(frozen=True)
class _SuffixDedupTasks:
    """Executor-side steps, each of which processes one shard or one bucket."""

    window: int
    buckets: int
    common_seed: int

    def _seeds(self, shard: TextShard, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's seed key: bucket id in the high 32 bits, hash in the low 32."""
        hashes = shard.hashes(anchors["position"], shard.seed)
        return (hashes % np.uint64(self.buckets << 32)).astype(np.int64)

    def count_seeds(self, shard_id: int, documents: pa.Table) -> pa.Table:
        shard = TextShard(documents, self.window)
        seeds, counts = np.unique(
            self._seeds(shard, shard.anchors()), return_counts=True
        )
        counts = np.minimum(counts, _MAX_SEED_COUNT).astype(np.uint16)
        return _build_shuffle_messages(
            shard_id, seeds >> 32, seeds=seeds.astype(np.uint32), counts=counts
        )

    def report_repeated_seeds(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        seeds, shard_ids = _unpack_messages(messages, "seeds", np.uint32)
        groups = np.unique(seeds, return_inverse=True)[1]
        totals = np.bincount(
            groups, _unpack_messages(messages, "counts", np.uint16)[0]
        )[groups]
        totals, is_repeated = (
            np.minimum(totals, _MAX_SEED_COUNT).astype(np.uint16),
            totals > 1,
        )
        return _build_shuffle_messages(
            bucket_id,
            shard_ids[is_repeated],
            seeds=seeds[is_repeated],
            counts=totals[is_repeated],
        )

    def send_runs(
        self, shard_id: int, documents: pa.Table, messages: pa.Table
    ) -> pa.Table:
        shard = TextShard(documents, self.window)
        seeds, bucket_ids = _unpack_messages(messages, "seeds", np.uint32)
        repeated_seeds = bucket_ids << 32 | seeds
        hot_seeds = repeated_seeds[
            _unpack_messages(messages, "counts", np.uint16)[0] >= self.common_seed
        ]

        anchors = shard.anchors()
        anchors, duplicate_anchors = _sort_and_dedup_locally(
            shard, anchors[_is_in(self._seeds(shard, anchors), repeated_seeds)]
        )
        seeds = self._seeds(shard, anchors)
        is_hot = _is_in(seeds, hot_seeds)
        hot_windows, duplicate_windows = _sort_and_dedup_locally(
            shard, shard.single_windows(anchors[is_hot])
        )
        content_bucket_ids = shard.hashes(
            hot_windows["position"], self.window
        ) % np.uint64(self.buckets)

        spans = _anchors_to_spans(
            np.concatenate([duplicate_anchors, duplicate_windows])
        )
        output_messages = [
            self._runs(shard_id, shard, anchors[~is_hot], seeds[~is_hot] >> 32),
            self._runs(shard_id, shard, hot_windows, content_bucket_ids),
            _build_shuffle_messages(
                shard_id, np.full(len(spans), shard_id), spans=spans
            ),
        ]
        return pa.concat_tables(output_messages, promote_options="default")

    def _runs(
        self,
        shard_id: int,
        shard: TextShard,
        anchors: np.ndarray,
        bucket_ids: np.ndarray,
    ) -> pa.Table:
        order = np.argsort(bucket_ids, kind="stable")
        anchors = anchors[order]
        bucket_ids = bucket_ids[order]
        offsets = find_run_offsets(bucket_ids)
        suffixes, left_contexts = np.hsplit(shard.contexts(anchors), [self.window])
        lcps, tails = front_code(suffixes, offsets[:-1])
        tails = _compress_segments(
            lengths_to_offsets(self.window - lcps)[offsets], tails
        )
        runs = _build_shuffle_messages(
            shard_id, bucket_ids, shared=lcps, lefts=left_contexts, anchors=anchors
        )
        return runs.add_column(3, "tails", tails)

    def find_repeats(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        max_left = self.window - seed_length(self.window)
        runs = zip(
            *(
                _decompress_column(messages[name].drop_null())
                for name in ("shared", "tails")
            )
        )
        order, lcps = merge_runs(list(runs), self.window)
        anchors, shard_ids = (
            values[order]
            for values in _unpack_messages(messages, "anchors", ANCHOR_DTYPE)
        )
        left_contexts = _unpack_messages(messages, "lefts", np.uint8)[0].reshape(
            -1, max_left
        )[order]
        duplicates = self._repeated_parts(anchors, lcps, left_contexts)

        local_spans, local_shard_ids = _unpack_messages(messages, "spans", _SPAN_DTYPE)
        has_duplicate = duplicates["right"] > 0
        spans = np.concatenate(
            [_anchors_to_spans(duplicates[has_duplicate]), local_spans]
        )
        shard_ids = np.concatenate([shard_ids[has_duplicate], local_shard_ids])
        order = np.argsort(shard_ids)
        return _build_shuffle_messages(bucket_id, shard_ids[order], spans=spans[order])

    def _repeated_parts(
        self, anchors: np.ndarray, lcps: np.ndarray, left_contexts: np.ndarray
    ) -> np.ndarray:
        """Trim sorted anchors to the windows that also occur in an earlier document.

        Two windows starting ``left_len`` bytes before their anchors are equal if they match on that
        many bytes to the left and on the remaining bytes to the right. All windows of an anchor
        overlap at its seed, so the duplicate windows form a single span.
        """
        left_order = argsort_rows(left_contexts)
        left_lcps = common_prefix_lengths(left_contexts[left_order])
        left_ranks = left_order.argsort()
        duplicates = anchors.copy()
        duplicates["left"] = duplicates["right"] = 0
        for left_len in range(left_contexts.shape[1] + 1):
            right_len = self.window - left_len
            candidates = np.flatnonzero(
                (anchors["left"] >= left_len) & (anchors["right"] >= right_len)
            )
            right_groups = np.cumsum(lcps < right_len)[candidates]
            left_groups = np.cumsum(left_lcps < left_len)[left_ranks[candidates]]
            groups = np.unique(right_groups << 32 | left_groups, return_inverse=True)[1]
            matches = candidates[
                _has_earlier_doc_in_group(groups, anchors["doc_id"][candidates])
            ]
            duplicates["left"][matches] = left_len
            duplicates["right"][matches] = np.maximum(
                duplicates["right"][matches], right_len
            )
        return duplicates

    def cut_spans(self, _: int, documents: pa.Table, messages: pa.Table) -> pa.Table:
        shard = TextShard(documents, self.window)
        raw_spans = _unpack_messages(messages, "spans", _SPAN_DTYPE)[0]
        starts = np.sort(raw_spans["start"])
        stops = np.sort(raw_spans["stop"])
        is_boundary = np.ones(len(raw_spans) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
            np.diff(shard.owners(starts)) > 0
        )
        starts = starts[is_boundary[:-1]]
        stops = stops[is_boundary[1:]]

        split_offsets = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(shard.data)]]
        )
        retained_bytes = shard.data[
            np.repeat(
                np.arange(len(split_offsets) - 1) % 2 == 0, np.diff(split_offsets)
            )
        ]
        span_offsets = starts.searchsorted(shard.offsets)
        doc_starts = shard.offsets[shard.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.offsets),
                "spans": to_list_array(span_offsets, spans),
                "kept": to_binary_array(
                    shard.offsets - lengths_to_offsets(stops - starts)[span_offsets],
                    retained_bytes,
                ),
            }
        )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    common_seed: int = 20_000,
) -> DataFrame:
    """Remove duplicate substrings from each row's UTF-8 text.

    Returns columns doc_id, n_bytes, spans and kept. ``spans`` holds the maximal removed byte
    ranges as [start, stop). ``kept`` holds the remaining text as binary, since a span boundary may
    fall inside a character. Substrings are matched against the original input and never cross
    document boundaries. ``shard_bytes`` and ``common_seed`` only tune partitioning.

    Null text is treated as empty. A substring is a duplicate only if it occurs under a smaller id,
    so repeats within a document or between rows with the same id are kept. Rows with a null id
    pass through unchanged and do not affect other rows.
    """
    if not 16 <= min_length <= 255:
        raise ValueError("The minimum length must be between 16 and 255 bytes")
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias(
        "text"
    )
    texts_df = documents.select(document_id(), text)
    total_bytes = texts_df.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = math.ceil(
        max(
            total_bytes / shard_bytes,
            min(num_partitions, total_bytes / _MIN_SHARD_BYTES),
        )
    )
    tasks = _SuffixDedupTasks(min_length, num_shards, min(common_seed, _MAX_SEED_COUNT))

    def apply_grouped(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        grouped = df.groupBy("receiver")
        return grouped.applyInArrow(
            lambda key, table: func(key[0].as_py(), table), schema
        )

    def apply_cogrouped(
        messages_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        grouped = shards_df.groupBy("receiver").cogroup(messages_df.groupBy("receiver"))
        return grouped.applyInArrow(
            lambda key, docs, messages: func(key[0].as_py(), docs, messages), schema
        )

    has_null_id = F.col("doc_id").isNull()
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
    shards_df = texts_df.filter(~has_null_id).withColumn("receiver", shard_id)
    seed_counts_df = apply_grouped(shards_df, tasks.count_seeds, _SEEDS_SCHEMA)
    repeated_seeds_df = apply_grouped(
        seed_counts_df, tasks.report_repeated_seeds, _SEEDS_SCHEMA
    )
    runs_df = apply_cogrouped(repeated_seeds_df, tasks.send_runs, _RUNS_SCHEMA)
    spans_df = apply_grouped(runs_df, tasks.find_repeats, _SPANS_SCHEMA)
    null_id_df = texts_df.filter(has_null_id).select(
        "doc_id", F.length("text"), F.array(), "text"
    )
    return apply_cogrouped(spans_df, tasks.cut_spans, _RESULT_SCHEMA).union(null_id_df)
