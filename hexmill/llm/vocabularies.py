"""Locate and read tokenizer files. The job reads them once and broadcasts their contents."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern expected by byte-level BPE rank files.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Preprocessing steps in the JSON config of a lowercasing BPE tokenizer with end-of-word suffixes.
_WORD_BPE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_BPE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename))


def read_ranked_tokens(path: str) -> list[bytes]:
    """Read the tokens from a ``.tiktoken`` file, ordered by rank, which is also the token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
        raise ValueError(f"The ranks in {path} don't count up from 0")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def read_tokenizer_json(path: str) -> str:
    """Read a Hugging Face ``tokenizers`` file as a JSON string."""
    return Path(path).read_text(encoding="utf-8")


def is_word_bpe(config: dict) -> bool:
    """Check for a BPE tokenizer that uses end-of-word suffixes, lowercases and drops whitespace."""
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_BPE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_BPE_PRE_TOKENIZERS
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(map(model.get, unsupported_options))
        and not any(
            any(map(added.get, match_flags)) for added in config["added_tokens"]
        )
        and not any(
            set(added["content"]) & set(" \n.,") for added in config["added_tokens"]
        )
    )
