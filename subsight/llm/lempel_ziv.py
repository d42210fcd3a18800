"""Greedy relative Lempel-Ziv parsing of word sequences against one reference block.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes for Large-Scale Storage
and Retrieval" (2010). A factor is the longest run starting at the current word that also occurs at
another position in the block. A greedy factor can end in the middle of a longer match, so the
boundaries between factors are checked as well.
"""

import numpy as np

from subsight.llm.arrays import expand_ranges, lengths_to_offsets


class ReferenceBlock:
    """A suffix array over sequences of word ids. Matches never cross a sequence boundary."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        offsets = lengths_to_offsets(lengths + 1)
        self.starts = offsets[:-1]
        self.stops = offsets[1:] - 1
        # Terminate each sequence with a unique sentinel.
        symbols = np.insert(
            words + len(lengths), np.cumsum(lengths), np.arange(len(lengths))
        )

        # Prefix doubling: level j ranks every suffix by its first 2**j symbols.
        self._levels = [symbols.astype(np.int64)]
        while (step := 2 ** (len(self._levels) - 1)) <= lengths.max():
            ranks = self._levels[-1]
            pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -step)
            self._levels.append(np.unique(pairs, return_inverse=True)[1])
        self._rank = self._levels.pop()
        self._suffixes = np.argsort(self._rank)

    def longest_match(self, pos: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated word sequence starting at each position."""
        ranks = self._rank[pos]
        before, after = (
            self._suffixes.take(ranks + step, mode="wrap") for step in (-1, 1)
        )
        return np.maximum(
            self._common_prefix(pos, before), self._common_prefix(pos, after)
        )

    def _common_prefix(self, pos: np.ndarray, other_pos: np.ndarray) -> np.ndarray:
        prefix_len = np.zeros(len(pos), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            prefix_len += (
                ranks[pos + prefix_len] == ranks[other_pos + prefix_len]
            ) * 2**level
        return prefix_len


def find_long_factors(
    block: ReferenceBlock, sequences: np.ndarray, min_len: int
) -> np.ndarray:
    """Factorize the given sequences of the block, each against the rest of the block.

    Returns an array with one (sequence, offset, length) column per factor. The factors cover
    exactly the words that lie in a match of at least ``min_len`` words. Parsing is vectorized
    across sequences, one factor per iteration.
    """
    factor_batches = [np.empty((3, 0), np.int64)]

    def record_matches(sequence_ids: np.ndarray, pos: np.ndarray) -> np.ndarray:
        lengths = block.longest_match(pos)
        factors = np.array([sequence_ids, pos - block.starts[sequence_ids], lengths])
        factor_batches.append(factors[:, lengths >= min_len])
        return lengths

    pos, prev_lengths = block.starts[sequences], np.zeros(len(sequences), np.int64)
    while len(sequences):
        lengths = record_matches(sequences, pos)
        # A match across this boundary starts inside the previous factor and ends within this one.
        sequence_idx, candidate_starts = expand_ranges(
            pos - np.minimum(prev_lengths, min_len) + 1,
            pos + np.minimum(lengths - min_len + 1, 0),
        )
        record_matches(sequences[sequence_idx], candidate_starts)
        pos = pos + np.maximum(lengths, 1)
        is_active = pos < block.stops[sequences]
        sequences, pos, prev_lengths = (
            sequences[is_active],
            pos[is_active],
            lengths[is_active],
        )
    return np.concatenate(factor_batches, axis=1)
