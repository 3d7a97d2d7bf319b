"""Front coding and k-way merging of sorted suffix runs.

Suffixes are rows of a byte matrix, truncated or zero-padded to a fixed width. The merge uses the
longest common prefix (LCP) aware loser tree of Bingmann, Eberle and Sanders (2017).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np

# Sentinel (LCP, suffix, index) for an exhausted run. It sorts after every real suffix.
_END_OF_RUN = (-1, b"", -1)


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel().argsort()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1)


def front_code(
    rows: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's LCP length with the previous row in its run, and all remaining bytes."""
    lcps = common_prefix_lengths(rows).astype(np.uint8)
    lcps[run_starts] = 0
    return lcps, rows[np.arange(rows.shape[1], dtype=np.uint8) >= lcps[:, None]]


def _decode_run(
    lcps: bytes, tails: bytes, width: int, first_index: int
) -> Iterator[tuple[int, bytes, int]]:
    suffix, end = b"", 0
    for index, lcp in enumerate(lcps, first_index):
        start, end = end, end + width - lcp
        suffix = suffix[:lcp] + tails[start:end]
        yield lcp, suffix, index
    yield _END_OF_RUN


def merge_runs(
    runs: Sequence[tuple[bytes, bytes]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs and return the suffix indices in sorted order and their LCP lengths.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Both
    suffixes in a comparison therefore have a known LCP with the last emitted suffix. The longer LCP
    wins without comparing bytes; on a tie, the comparison starts after the common prefix.
    """
    iterators, total = [], 0
    for lcps, tails in runs:
        iterators.append(_decode_run(lcps, tails, width, total))
        total += len(lcps)
    num_runs = len(iterators)
    heads = [b""] * num_runs
    head_indices = [0] * num_runs
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        """Propagate the run's next suffix up the tree to the root or the first empty node."""
        lcp, heads[run], head_indices[run] = next(iterators[run])
        node = (run + num_runs) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                suffix = heads[run]
                other_suffix = heads[other_run]
                while (
                    other_lcp < width and suffix[other_lcp] == other_suffix[other_lcp]
                ):
                    other_lcp += 1
                loser_lcps[node] = other_lcp
                if other_lcp < width and other_suffix[other_lcp] < suffix[other_lcp]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    order, merged_lcps = array("q"), array("q")
    for run in range(num_runs):
        winner, lcp = advance(run)
    for _ in range(total):
        order.append(head_indices[winner])
        merged_lcps.append(lcp)
        winner, lcp = advance(winner)
    return np.array(order), np.array(merged_lcps)
