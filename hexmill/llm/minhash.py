"""Shingling, 8-bit MinHash signatures (Li and König, 2010) and matching within a tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hexmill.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    get_segment_positions,
    find_run_offsets,
)

_SIGNATURE_SYMBOLS = 192
_BLOCK_SHINGLES = 1 << 16


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return zero-based dictionary codes for the values and the number of distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


class Shingles:
    """The ``width``-word shingles of a batch of texts. A shorter, non-blank text has just one."""

    def __init__(self, texts: pa.Array, width: int):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().fill_null(0).to_numpy()
        # Pad short texts to one full shingle with word id 0.
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        pad_positions = np.repeat(np.cumsum(lengths), padding)
        counts = np.maximum(lengths + padding - width + 1, 0)
        self._width = width
        self._words = np.insert(words.indices.to_numpy() + 1, pad_positions, 0)
        self._spellings = words.dictionary
        self._starts = np.repeat(
            lengths_to_offsets(lengths + padding)[:-1], counts
        ) + get_segment_positions(counts)
        self.offsets = lengths_to_offsets(counts)

    def _columns(self, values: np.ndarray) -> list[np.ndarray]:
        num_windows = max(len(values) - self._width + 1, 0)
        return [values[offset : offset + num_windows] for offset in range(self._width)]

    def codes(self) -> np.ndarray:
        """Return an integer code per shingle, collision-free within this batch of texts."""
        base = len(self._spellings) + 1
        codes, limit = np.int64(0), 1
        for column in self._columns(self._words):
            if limit * base >= 1 << 63:
                codes, limit = _factorize(codes)
            codes, limit = codes * base + column, limit * base
        return codes[self._starts]

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash per shingle that is stable across tasks."""
        vocabulary = [
            b"",
            *self._spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        hashes = np.uint64(0)
        for column in self._columns(word_hashes[self._words]):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
        return splitmix64(hashes).astype(np.uint32)[self._starts]

    def sets(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return the distinct shingle codes of each text."""
        sorted_codes = (
            np.sort(codes[start:stop]) for start, stop in pairwise(self.offsets)
        )
        return [
            text_codes[find_run_offsets(text_codes)[:-1]] for text_codes in sorted_codes
        ]


@dataclass(frozen=True)
class SignatureScheme:
    """A MinHash signature layout of ``chunks`` chunks, each of ``chunk_symbols`` one-byte symbols.

    Two signatures that differ in fewer than 2 * ``chunks`` symbols must, by the pigeonhole
    principle, have a chunk in which they differ in at most one (Norouzi, Punjani and Fleet, 2012).
    """

    width: int
    threshold: Fraction
    chunks: int
    chunk_symbols: int

    @classmethod
    def choose(
        cls, width: int, threshold: float, false_negative_rate: float
    ) -> SignatureScheme:
        """Choose the longest chunks that satisfy ``false_negative_rate``.

        The rate bounds the probability that a pair at the threshold exceeds the Hamming radius.
        """
        mismatch_prob = (1 - threshold) * 255 / 256
        for chunk_symbols in range(8, 1, -1):
            chunks = _SIGNATURE_SYMBOLS // chunk_symbols
            n = chunks * chunk_symbols
            tail_probs = (
                math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
                for k in range(2 * chunks, n + 1)
            )
            if threshold <= 1 and sum(tail_probs) <= false_negative_rate:
                return cls(
                    width,
                    Fraction(threshold).limit_denominator(1_000_000),
                    chunks,
                    chunk_symbols,
                )
        raise ValueError(
            f"No signature can index a similarity threshold of {threshold}"
        )

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def sign(self, shingles: Shingles) -> np.ndarray:
        """Compute a signature per text, with one int64 per chunk. Texts without words get zeros."""
        hashes = shingles.hashes()
        offsets = shingles.offsets
        seeds = np.arange(1, self.chunks * self.chunk_symbols + 1, dtype=np.uint64)
        multipliers = splitmix64(seeds).astype(np.uint32) | 1
        min_hashes = np.zeros((len(multipliers), len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for start, stop in pairwise(
            find_run_offsets(offsets[non_empty] // _BLOCK_SHINGLES)
        ):
            text_indices = non_empty[start:stop]
            block = hashes[offsets[text_indices[0]] : offsets[text_indices[-1] + 1]]
            text_starts = offsets[text_indices] - offsets[text_indices[0]]
            min_hashes[:, text_indices] = [
                np.minimum.reduceat(block * factor, text_starts)
                for factor in multipliers
            ]
        symbols = np.zeros((len(offsets) - 1, self.chunks, 8), np.uint8)
        hash_bytes = min_hashes.T * np.uint32(0x9E3779B1) >> 24
        symbols[:, :, : self.chunk_symbols] = hash_bytes.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        return symbols.view("<i8")[:, :, 0]

    def link(
        self, texts: pa.Array, signatures: np.ndarray, roots: np.ndarray, split: int
    ) -> np.ndarray:
        """Merge the ``roots`` of texts within the Hamming radius that meet the Jaccard threshold.

        Texts before index ``split`` are compared with the remaining texts, or with each other if
        none remain. Pairs that already share a root are skipped.
        """
        shingles = Shingles(texts, self.width)
        codes, num_distinct = _factorize(shingles.codes())
        shingle_sets = shingles.sets(codes)
        in_current_set = np.zeros(num_distinct, bool)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        roots = roots.copy()
        symbols = signatures.view(np.uint8)
        for i in range(min(split, len(shingle_sets) - 1)):
            start = split if split < len(shingle_sets) else i + 1
            candidates = start + np.flatnonzero(roots[start:] != roots[i])
            candidates = candidates[
                (symbols[candidates] != symbols[i]).sum(axis=1) <= self.radius
            ]
            if not len(candidates):
                continue
            in_current_set[shingle_sets[i]] = True
            is_shared = in_current_set[
                np.concatenate([shingle_sets[j] for j in candidates])
            ]
            in_current_set[shingle_sets[i]] = False
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[i] + sizes[candidates] - overlaps
            matches = candidates[
                overlaps * self.threshold.denominator
                >= union_sizes * self.threshold.numerator
            ]
            if len(matches):
                roots_to_merge = roots[np.append(matches, i)]
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
        return roots
