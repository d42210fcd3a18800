"""Vectorized, executor-side tokenization and word hashing for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

from subsight.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Hashing is vectorized over 8-byte chunks. The rare words longer than this are hashed individually.
_LONG_WORD_BYTES = 64
_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as offsets into a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]:first[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> Self:
        """Tokenize UTF-8 texts on runs of ``separators``, which must include a space."""
        data = b" ".join([*texts, b" " * 8])
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(lengths_to_offsets(values)[self.first])

    def opens_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return np.arange(len(self.starts)) + width <= np.repeat(
            self.first[1:], self.counts
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        hashes = mix64(
            hashes ^ uint64_view[self.starts] & _LOW_BYTES[lengths.clip(max=8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[remaining.clip(max=8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word window starting at each word, truncated at the end of the array."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined)
