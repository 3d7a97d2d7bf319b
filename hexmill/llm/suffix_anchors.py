"""Select the suffixes of a text shard that must be sorted to find every repeated substring.

A window is any substring of the minimum length within one document. Its anchor is the start of its
seed, the substring of about half its length with the smallest hash (a minimizer; Roberts et al.,
2004). The seed depends only on the window's bytes, so identical windows have their anchors at the
same offset, and adjacent windows usually share an anchor. It is therefore enough to sort the
suffixes at the anchors, each with the few bytes of left context that its windows cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hexmill.llm.arrays import (
    flatten_bytes,
    splitmix64,
    get_segment_positions,
    find_run_offsets,
)

# An anchor's windows cover the byte range [position - left, position + right).
ANCHOR_DTYPE = np.dtype(
    [("position", "<i4"), ("left", "u1"), ("right", "u1"), ("doc_id", "<i8")]
)

_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _BLOCK_SIZE - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextShard:
    """A shard's texts as one byte array, sorted so the layout is independent of input row order."""

    def __init__(self, documents: pa.Table, window: int):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = documents["doc_id"].to_numpy()
        self.offsets, self.data = flatten_bytes(documents["text"])
        self.window = window
        self.seed = seed_length(window)
        self._padded = np.pad(self.data, window)
        self._words = np.ndarray(
            len(self.data), "<u8", self._padded, window, strides=(1,)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return self.offsets.searchsorted(positions, side="right") - 1

    def _block_anchors(self, start: int, stop: int) -> np.ndarray:
        seeds_per_window = self.window - self.seed + 1
        num_seeds = stop - start + seeds_per_window - 1
        hashes = np.zeros(num_seeds, np.uint64)
        for offset in range(start, start + self.seed, 8):
            hashes = (
                hashes ^ hashes >> 32 ^ self._words[offset : offset + num_seeds]
            ) * _HASH_MULTIPLIER
        hashes = hashes & ~_POSITION_MASK | np.arange(num_seeds, dtype=np.uint64)
        covered = 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return start + (hashes & _POSITION_MASK)

    def anchors(self) -> np.ndarray:
        """Return the anchors of all windows in the shard."""
        minimizers = np.empty(len(self.data), np.int32)
        num_windows = len(self.data) - self.window + 1
        for start in range(0, num_windows, _BLOCK_SIZE):
            stop = min(start + _BLOCK_SIZE, num_windows)
            minimizers[start:stop] = self._block_anchors(start, stop)
        tail_lengths = np.minimum(np.diff(self.offsets), self.window - 1)
        minimizers[
            np.repeat(self.offsets[1:] - 1, tail_lengths)
            - get_segment_positions(tail_lengths)
        ] = -1

        run_offsets = find_run_offsets(minimizers)
        is_valid = minimizers[run_offsets[:-1]] >= 0
        first = run_offsets[:-1][is_valid]
        last = run_offsets[1:][is_valid] - 1
        anchors = np.empty(len(first), ANCHOR_DTYPE)
        anchors["position"] = positions = minimizers[first]
        anchors["left"], anchors["right"] = (
            positions - first,
            last + self.window - positions,
        )
        anchors["doc_id"] = self.doc_ids[self.owners(positions)]
        return anchors

    def single_windows(self, anchors: np.ndarray) -> np.ndarray:
        """Expand the anchors into one anchor per window, positioned at the window's start."""
        window_counts = anchors["left"].astype(int) + anchors["right"] - self.window + 1
        window_anchors = np.repeat(anchors, window_counts)
        window_anchors["position"] += (
            get_segment_positions(window_counts) - window_anchors["left"]
        )
        window_anchors["left"], window_anchors["right"] = 0, self.window
        return window_anchors

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length`` bytes starting at each position."""
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, length, 8):
            hashes = splitmix64(
                hashes ^ self._words[positions + min(offset, length - 8)]
            )
        return hashes

    def contexts(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's suffix followed by its reversed left context, both zero-padded."""
        max_left = self.window - self.seed
        context = sliding_window_view(self._padded, max_left + self.window)[
            anchors["position"] + self.seed
        ]
        indices = np.arange(self.window, dtype=np.uint8)
        suffixes = context[:, max_left:] * (indices < anchors["right"][:, None])
        left_contexts = context[:, max_left - 1 :: -1] * (
            indices[:max_left] < anchors["left"][:, None]
        )
        return np.hstack([suffixes, left_contexts])


def seed_length(window: int) -> int:
    return window // 16 * 8
