"""Count tokens without materializing them, using a finite-state transducer and a prefix scan.

Texts are split into fixed-size chunks regardless of word or character boundaries. All chunks are
processed in parallel, so one long text vectorizes as well as many short ones. Each chunk is
summarized by a map from its possible entry states to its exit state and token count. These maps
compose associatively, so a prefix scan gives the cumulative count at the end of each chunk
(Mytkowicz, Musuvathi and Schulte, 2014). No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hexmill.llm.arrays import flatten_bytes, lengths_to_offsets, slice_batches
from hexmill.llm.corpus import select_texts
from hexmill.llm.transducer import START_STATE, CountingTransducer
from hexmill.llm.vocabularies import is_word_bpe, read_tokenizer_json

# A slice compiles at most about one transition per byte, so this also bounds the transducer's size.
_SLICE_BYTES = 1 << 20
_LOOKBACK_BYTES = 32
_NOT_COMPUTED = -1


def _predict_entry_states(
    transducer: CountingTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Predict each chunk's entry state from its lookback bytes; exact if they contain a space."""
    stream = np.pad(chunks.ravel(), (_LOOKBACK_BYTES, 0), constant_values=ord(" "))
    lookback = sliding_window_view(stream, _LOOKBACK_BYTES)[: -1 : chunks.shape[1]]
    up_to_last_space = np.logical_or.accumulate(lookback[:, ::-1] == ord(" "), axis=1)[
        :, ::-1
    ]
    last_words = np.where(up_to_last_space, np.uint8(ord(" ")), lookback)
    return transducer.run(np.full(len(lookback), START_STATE), last_words)[0]


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's row and the token count per entry state (row) and chunk (column).

    Rows are added until every exit state of a chunk is also an evaluated entry state of the next.
    """
    predicted_states = entry_states = _predict_entry_states(transducer, chunks)
    entry_rows, exit_rows, count_rows = [], [], []
    while True:
        is_active = entry_states != _NOT_COMPUTED
        exit_states = np.full(len(chunks), _NOT_COMPUTED)
        counts = np.zeros(len(chunks), np.int64)
        exit_states[is_active], counts[is_active] = transducer.run(
            entry_states[is_active], chunks[is_active]
        )
        entry_rows.append(entry_states)
        exit_rows.append(exit_states)
        count_rows.append(counts)

        exit_matrix = np.stack(exit_rows)
        exit_matrix[:, -1] = _NOT_COMPUTED
        next_rows = np.where(exit_matrix == _NOT_COMPUTED, 0, _NOT_COMPUTED)
        for row, row_states in enumerate(entry_rows):
            next_rows[exit_matrix == np.roll(row_states, -1)] = row
        row, chunk = np.nonzero(next_rows == _NOT_COMPUTED)
        if not len(row):
            return next_rows, np.stack(count_rows)
        # Try a new state on all chunks with the same predicted entry state. Otherwise, input such
        # as 'aaaa...' would need one row per chunk.
        candidate_states = np.full(predicted_states.max() + 1, _NOT_COMPUTED)
        candidate_states[predicted_states[chunk + 1]] = exit_matrix[row, chunk]
        entry_states = candidate_states[predicted_states]


def _compute_cumulative_counts(next_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count per chunk by composing the state maps in log n steps."""
    stride = 1
    while stride < next_rows.shape[1]:
        mid_rows = next_rows[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], mid_rows, 0
        )
        next_rows[:, stride:] = np.take_along_axis(next_rows[:, stride:], mid_rows, 0)
        stride *= 2
    return counts[0]


def _count_batch_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_bytes: int
) -> np.ndarray:
    inputs = [transducer.input_bytes(text) for text in texts]
    # Pad each text's last chunk with spaces to end its last word and reset to the start state.
    chunk_counts = [len(encoded) // chunk_bytes + 1 for encoded in inputs]
    padded = b"".join(
        encoded.ljust(count * chunk_bytes)
        for encoded, count in zip(inputs, chunk_counts)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes)
    token_offsets = np.append(
        0, _compute_cumulative_counts(*_build_state_maps(transducer, chunks))
    )
    return np.diff(token_offsets[lengths_to_offsets(chunk_counts)])


def count_tokens(
    documents: DataFrame, tokenizer_path: str, chunk_bytes: int = 256
) -> DataFrame:
    """Count the bytes and tokens in each row's full text, returning (doc_id, n_bytes, n_tokens).

    ``tokenizer_path`` is the JSON file of a lowercasing BPE tokenizer with end-of-word markers.
    Counts match the tokenizers library with no special tokens added; a special token that appears
    in the text counts as one token. Null or empty text has 0 tokens, null ids are preserved, and
    duplicate rows are counted separately.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    if not is_word_bpe(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} is not a lower-casing BPE with word ends")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            transducer = transducer or CountingTransducer(tokenizer_broadcast.value)
            transducer.limit_memory()
            counts = {
                "n_bytes": np.diff(flatten_bytes(batch["text"])[0]),
                "n_tokens": _count_batch_tokens(
                    transducer, batch["text"].to_pylist(), chunk_bytes
                ),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    return select_texts(documents).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
