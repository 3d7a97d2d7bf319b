"""SimHash fingerprints of word windows (Charikar, 2002) and a Hamming index, as column expressions.

Each fingerprint bit is the majority vote of that bit across the window's word hashes. Votes are
accumulated as prefix sums, with three 20-bit counters packed into each 64-bit lane, so a window of
any length can be fingerprinted from the difference of two prefix sums.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BITS = 60
MAX_WORDS = 250_000

_NUM_LANES = 20
_ONE_PER_COUNTER = 1 | 1 << _NUM_LANES | 1 << 2 * _NUM_LANES
_NUM_BLOCKS = 5
_BLOCK_BITS = FINGERPRINT_BITS // _NUM_BLOCKS


def _add_votes(lanes: Column, hashed: Column) -> Column:
    def update_lane(lane: Column, index: Column) -> Column:
        return lane + F.call_function("shiftright", hashed, index).bitwiseAND(
            _ONE_PER_COUNTER
        )

    return F.transform(lanes, update_lane)


def _zero_votes() -> Column:
    return F.array_repeat(F.lit(0), _NUM_LANES).cast("array<bigint>")


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def total_votes(words: Column) -> Column:
    """Return the packed vote counts summed over all words."""
    return F.aggregate(_hash_words(words), _zero_votes(), _add_votes)


def cumulative_votes(words: Column) -> Column:
    """Return prefix sums of the packed vote counts, starting with the empty prefix."""

    def append_prefix_sum(sums: Column, hashed: Column) -> Column:
        return F.array_append(sums, _add_votes(F.element_at(sums, -1), hashed))

    return F.aggregate(_hash_words(words), F.array(_zero_votes()), append_prefix_sum)


def fingerprint(
    size: Column, votes: Column, votes_before: Column | None = None
) -> Column:
    """Compute the fingerprint of a ``size``-word window from ``votes`` minus ``votes_before``."""
    # Adding the bias sets a counter's high bit if and only if a majority of the words vote for it.
    bias = ((1 << _NUM_LANES - 1) - 1 - F.shiftright(size, 1)).cast(
        "long"
    ) * _ONE_PER_COUNTER

    def get_majority_bits(lane: int) -> Column:
        counters = (
            votes[lane] - (0 if votes_before is None else votes_before[lane]) + bias
        )
        return F.shiftright(counters, _NUM_LANES - 1 - lane).bitwiseAND(
            _ONE_PER_COUNTER << lane
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(get_majority_bits, range(_NUM_LANES)),
    )


def block_keys(fingerprints: Column) -> Column:
    """Split a fingerprint into five keys, each combining a block's bits with its index."""
    blocks = (
        F.shiftright(fingerprints, index * _BLOCK_BITS) for index in range(_NUM_BLOCKS)
    )
    return F.array(
        *(
            block.bitwiseAND((1 << _BLOCK_BITS) - 1) + (index << _BLOCK_BITS)
            for index, block in enumerate(blocks)
        )
    )


def block_flip_masks(radius: int) -> Column:
    """Return the bit-flip masks to index per block so fingerprints within ``radius`` share a key.

    When ``radius`` bits differ across five blocks, some block contains at most a fifth of them.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]
    return F.lit(masks)
