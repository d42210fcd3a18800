"""Byte-level BPE encoding on executors, with the character span of every token.

The vocabulary is loaded from a ``tokenizers`` JSON file, and token IDs match that library's output.
Encoding uses ``tiktoken``, which is several times faster on the same vocabulary.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast tokenizer, loaded once per worker. Special tokens are encoded as plain text."""

    _encoding: Broadcast
    _definition: Broadcast
    _token_bytes: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a tokenizer file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        ranks = _build_merge_ranks(json.loads(definition))
        encoding = tiktoken.Encoding(
            file.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        byte_lengths = np.zeros(max(ranks.values()) + 1, np.uint16)
        byte_lengths[list(ranks.values())] = list(map(len, ranks))
        broadcast = spark.sparkContext.broadcast
        return cls(broadcast(encoding), broadcast(definition), byte_lengths)

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs of the full text as unsigned 32-bit integers."""
        try:
            return self._encoding.value.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex overflows its stack on about a million consecutive whitespace characters.
            fallback = tokenizers.Tokenizer.from_str(self._definition.value)
            fallback.encode_special_tokens = True
            return np.array(
                fallback.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) offsets in code points.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        byte_lengths = self._token_bytes[self.encode(text)]
        byte_ends = np.cumsum(byte_lengths, dtype=np.int64)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        is_char_start = (
            np.frombuffer(text.encode(), np.uint8) & 0b11000000 != 0b10000000
        )
        cumulative_chars = np.cumsum(is_char_start)
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )


def _build_merge_ranks(definition: dict) -> dict[bytes, int]:
    """Map each non-special token's bytes to its ID, validating that IDs work as merge ranks."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids must follow the order of its merges")

    # The file stores printable bytes (except space) as is and maps the rest to U+0100 onward.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(printable_bytes))
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_ids = {token["id"] for token in definition["added_tokens"]}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id not in special_ids
    }
