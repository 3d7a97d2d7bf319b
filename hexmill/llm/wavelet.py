"""Wavelet matrix for one shard of token ids (Claude, Navarro and Ordóñez, 2015).

Plane 0 holds the most significant bit of every id. Before each subsequent plane, the ids are stably
partitioned by their bit in the previous plane, zeros first. Traversing down costs one ``rank`` per
plane and traversing up costs one ``select``. Equal ids end up contiguous, which makes counting
cheap and the lower planes compressible.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Ids are permuted in blocks of this size so that their indices stay in the CPU cache.
_BLOCK_SIZE = 1 << 16


class BitPlane:
    """A bit vector that supports rank and select using a cumulative popcount per 64-bit word."""

    def __init__(self, words: np.ndarray, length: int):
        self._words = words
        self._length = length

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        return np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))

    @property
    def zeros(self) -> int:
        return self._length - int(self._ones_before_word[-1])

    def bits(self) -> np.ndarray:
        unpacked = np.unpackbits(
            self._words.view(np.uint8), count=self._length, bitorder="little"
        )
        return unpacked.view(bool)

    def bit(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, bit: bool | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_index = positions >> 6
        ones = self._ones_before_word[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        prefix_counts = self._ones_before_word
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_index = prefix_counts.searchsorted(ranks, side="right") - 1
        bits = np.unpackbits(
            self._words[word_index].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        running_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word_index + np.argmax(
            running_counts > (ranks - prefix_counts[word_index])[:, None], axis=1
        )

    def down(self, bit: bool | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros

    def up(self, bit: bool, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to this one, given their bit in this plane."""
        return self.select(bit, positions - bit * self.zeros)


def _iter_block_permutations(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's permutation as (source block, indices in block, slice of the next plane)."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _BLOCK_SIZE):
            block = slice(start, start + _BLOCK_SIZE)
            indices = np.flatnonzero(mask[block])
            yield block, indices, slice(offset, offset + len(indices))
            offset += len(indices)


def build_planes(ids: np.ndarray) -> np.ndarray:
    """Build the bit planes of an id sequence as byte rows padded to whole 64-bit words."""
    max_id = int(ids.max(initial=1))
    ids = ids.astype(np.min_scalar_type(max_id))
    planes = np.zeros((max_id.bit_length(), (len(ids) // 64 + 1) * 8), np.uint8)
    reordered = np.empty_like(ids)
    for plane, shift in zip(planes, reversed(range(len(planes)))):
        bits = (ids & 1 << shift) != 0
        plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
        for block, indices, next_plane_slice in _iter_block_permutations(bits):
            reordered[next_plane_slice] = ids[block].take(indices)
        ids, reordered = reordered, ids
    return planes


class WaveletMatrix:
    """A queryable sequence of ``length`` ids, backed by its serialized bit planes."""

    def __init__(self, planes: bytes, length: int):
        words = np.frombuffer(planes, "<u8").reshape(-1, length // 64 + 1)
        self._planes = [BitPlane(row, length) for row in words]
        self._length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int32)
        for plane in self._planes:
            bits = plane.bit(positions)
            ids = ids << 1 | bits
            positions = plane.down(bits, positions)
        return ids

    def _path(self, token_id: int) -> list[tuple[BitPlane, bool]]:
        shifts = reversed(range(len(self._planes)))
        return [
            (plane, bool(token_id >> shift & 1))
            for plane, shift in zip(self._planes, shifts)
        ]

    def _bottom_range(self, token_id: int) -> range:
        if not 0 <= token_id < 1 << len(self._planes):
            return range(0)
        bounds = np.array([0, self._length])
        for plane, bit in self._path(token_id):
            bounds = plane.down(bit, bounds)
        return range(*bounds)

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token id."""
        return len(self._bottom_range(token_id))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        bottom_range = self._bottom_range(token_id)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.up(bit, positions)
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting the permutations from the last plane to the first."""
        ids = np.zeros(self._length, np.min_scalar_type((1 << len(self._planes)) - 1))
        reordered = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self._planes)):
            ids, reordered = reordered, ids
            reordered[plane.zeros :] |= 1 << shift
            for block, indices, next_plane_slice in _iter_block_permutations(
                plane.bits()
            ):
                ids[block][indices] = reordered[next_plane_slice]
        return ids
