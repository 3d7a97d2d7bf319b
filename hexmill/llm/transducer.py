"""A BPE tokenizer with end-of-word suffixes, compiled into a deterministic byte-level transducer.

Each state holds the current word's character class, the pending suffix whose tokenization depends
on later input, and any partial UTF-8 character. Each transition emits the number of tokens that its
input byte finalizes. BPE has bounded lookahead (Berglund and van der Merwe, 2023), so the state
space is finite. It is far too large to enumerate and a text visits few states, so transitions are
compiled lazily on first use.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer, normalizers

START_STATE = 0

# This byte never occurs in valid UTF-8, so it is a safe sentinel for special tokens.
_SPECIAL_MARKER = b"\xff"
# Treated as separate words when they start at a word boundary.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SPACE, _LETTERS, _DIGIT, _SIGNS, _MAYBE_CONTRACTION = range(5)
_UNMERGEABLE_RANK = 1 << 30
_SLOT_BITS = 21
_MAX_TRANSITIONS = 500_000


class CountingTransducer:
    """A vectorized token counter for batches of byte strings."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        tokens = (token.removesuffix(self._word_end) for token in model["vocab"])
        self._token_starts = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        special_tokens = sorted(
            (added["content"] for added in config["added_tokens"]), reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Use the tokenizer's own Unicode tables to match its letter and case classification.
        empty_model = model | {"vocab": {}, "merges": []}
        self._unicode = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        self._start_afresh()

    def _start_afresh(self) -> None:
        self._states = [(_SPACE, "", b"")]
        self._state_ids = {self._states[START_STATE]: START_STATE}
        self._transitions: dict[int, int] = {}
        self._slots = np.full((1 << _SLOT_BITS, 2), -1, np.int64)
        self._token_ends = cache(self._merge)
        self._spelling = cache(self._spell)

    def limit_memory(self) -> None:
        """Clear the caches if there are too many transitions, invalidating existing state ids."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._start_afresh()

    def input_bytes(self, text: str) -> bytes:
        """Encode text as NFC-normalized UTF-8, replacing special tokens with a sentinel byte."""
        parts = (
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in self._specials.split(text)
        )
        return _SPECIAL_MARKER.join(part.encode() for part in parts)

    def run(
        self, states: np.ndarray, byte_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each byte row from its initial state and return final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(byte_rows.T):
            keys = states << 8 | column
            slots = (keys * 0x2545F4914F6CDD1D >> 64 - _SLOT_BITS) & (
                1 << _SLOT_BITS
            ) - 1
            cached_keys, transitions = self._slots.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                transitions[misses] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                to_cache = misses[cached_keys[misses] < 0]
                self._slots[slots[to_cache]] = np.stack(
                    [keys[to_cache], transitions[to_cache]], axis=1
                )
            states = transitions >> 32
            token_counts += transitions & 0xFFFFFFFF
        return states, token_counts

    def _transition(self, key: int) -> int:
        """Map ``state << 8 | byte`` to ``next_state << 32 | tokens_emitted``."""
        transition = self._transitions.get(key)
        if transition is None:
            emitted, next_state = self._read_byte(
                self._states[key >> 8], bytes([key & 0xFF])
            )
            state_id = self._state_ids.setdefault(next_state, len(self._states))
            if state_id == len(self._states):
                self._states.append(next_state)
            transition = self._transitions[key] = state_id << 32 | emitted
        return transition

    def _read_byte(self, state: tuple, byte: bytes) -> tuple[int, tuple]:
        char_class, pending, partial_char = state
        if byte == _SPECIAL_MARKER:
            return self._end_word(char_class, pending) + 1, self._states[START_STATE]
        char_bytes = partial_char + byte
        lead_byte = char_bytes[0]
        if len(char_bytes) < 1 + (lead_byte >= 0xC0) + (lead_byte >= 0xE0) + (
            lead_byte >= 0xF0
        ):
            return 0, (char_class, pending, char_bytes)
        total_emitted = 0
        for next_class, symbols in self._spelling(char_bytes):
            emitted, char_class, pending = self._read_character(
                char_class, pending, next_class, symbols
            )
            total_emitted += emitted
        return total_emitted, (char_class, pending, b"")

    def _spell(self, char_bytes: bytes) -> list[tuple[int, str]]:
        """Lowercase a character and return the class and vocabulary symbols of each code point."""
        pre_tokenize = self._unicode.pre_tokenizer.pre_tokenize_str
        classified_chars = []
        for char in normalizers.Lowercase().normalize_str(
            char_bytes.decode(errors="ignore")
        ):
            if not pre_tokenize(char):
                classified_chars.append((_SPACE, ""))
                continue
            probes = {_LETTERS: "a", _SIGNS: "!"}.items()
            classes = [
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + char)) == 1
            ]
            classified_chars.append(
                (classes[0] if classes else _DIGIT, pre_tokenize(char)[0][0])
            )
        return classified_chars

    def _read_character(
        self, char_class: int, pending: str, next_class: int, symbols: str
    ) -> tuple[int, int, str]:
        """Pre-tokenize one character; return the emitted token count, class and pending suffix."""
        emitted = 0
        if char_class == _MAYBE_CONTRACTION:
            word = pending + symbols
            if word in _CONTRACTIONS:
                return self._end_word(_LETTERS, word), _SPACE, ""
            if next_class == _LETTERS and any(
                form.startswith(word) for form in _CONTRACTIONS
            ):
                return 0, char_class, word
            if pending == "'":
                char_class = _SIGNS
            else:
                emitted = 1
                char_class = _LETTERS
                pending = pending[1:]
        if next_class != char_class or char_class == _DIGIT:
            emitted = emitted + self._end_word(char_class, pending)
            pending = ""
            if symbols == "'":
                return emitted, _MAYBE_CONTRACTION, symbols
        finalized, pending = self._settle(pending + symbols)
        return emitted + finalized, next_class, pending

    def _end_word(self, char_class: int, pending: str) -> int:
        if char_class == _MAYBE_CONTRACTION or not pending:
            return len(pending)
        return len(self._token_ends(pending, True))

    def _settle(self, pending: str) -> tuple[int, str]:
        """Return the number of finalized leading tokens in a partial word and the remaining suffix.

        Regardless of later input, the last symbol belongs to a prefix of some vocabulary token,
        and the symbols before that token are merged independently. Leading tokens common to all
        such candidate splits are final.
        """
        if not pending or pending in self._token_starts:
            return 0, pending
        candidate_starts = (
            i for i in range(1, len(pending)) if pending[i:] in self._token_starts
        )
        common_ends = commonprefix(
            [self._token_ends(pending[:i]) for i in candidate_starts]
        )
        return len(common_ends), pending[common_ends[-1] :] if common_ends else pending

    def _merge(self, symbols: str, ends_word: bool = False) -> tuple[int, ...]:
        """Apply BPE merges to ``symbols`` and return the end offset of each token."""
        parts = [*symbols[:-1], symbols[-1] + self._word_end * ends_word]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(pair, _UNMERGEABLE_RANK) for pair in pairwise(parts)
            ]
            merge_index = ranks.index(min(ranks))
            if ranks[merge_index] == _UNMERGEABLE_RANK:
                break
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return tuple(accumulate(map(len, parts)))
