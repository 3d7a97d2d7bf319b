"""Cache token ids so that each distinct word in a partition is encoded only once.

Texts are split into fragments at boundaries that no token of a word-splitting BPE can span: before
whitespace that follows non-whitespace, and before a full stop or comma that follows a letter. A
text's token ids are then the concatenation of its fragments' ids.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexmill.llm.arrays import flatten_bytes

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _find_fragment_offsets(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data.take(space_offsets - 1, mode="clip")
    second_prev_byte = data.take(space_offsets - 2, mode="clip")
    maybe_multibyte_space = (prev_byte >= 0x80) & _build_byte_mask(
        _MULTIBYTE_SPACE_BYTES
    )[second_prev_byte]
    is_boundary[space_offsets] = (prev_byte > ord(" ")) & ~maybe_multibyte_space
    punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_offsets] = _build_byte_mask(string.ascii_letters.encode())[
        data[punct_offsets - 1]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class FragmentEncoder:
    """Encodes texts, passing only uncached fragments to ``encode_new``.

    The cache is cleared whenever it exceeds ``memory_bytes``, which affects speed but not results.
    """

    def __init__(
        self, encode_new: Callable[[list[str]], pa.Array], memory_bytes: int = 48 << 20
    ):
        self._encode_new = encode_new
        self._memory_bytes = memory_bytes
        self._forget()

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        # Building the hash table from the small batch is cheaper than from the large cache.
        batch_indices = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(uncached)
        )
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        strings = uncached.to_numpy(zero_copy_only=False).tolist()
        self._ids = pa.concat_arrays([self._ids, self._encode_new(strings)])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        text_offsets, data = flatten_bytes(texts)
        offsets = _find_fragment_offsets(text_offsets, data)
        fragments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        token_offsets = ids.offsets.take(np.searchsorted(offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)
