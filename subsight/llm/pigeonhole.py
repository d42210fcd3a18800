"""Pigeonhole signatures that guarantee a match between any two similar sets.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Similar sets differ in at most H elements. The universe is hash-partitioned into segments,
and each segment of a set gets a weight: 0 skips it, 1 probes for exact matches on it, and 2 also
probes for sets whose segment differs by one element. An unmatched set differs by at least the sum
of the weights, so any weights summing to H + 1 find every similar set. Each set chooses the weights
that probe the shortest posting lists.

Sets are indexed by size band. Each set probes for candidates no larger than itself, which fall in
the same band or the one below.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from subsight.llm.arrays import mix64


class SizeBand(NamedTuple):
    """An inclusive range of set sizes that share the same partitioning into segments."""

    smallest: int
    largest: int
    segments: int


@dataclass(frozen=True)
class PostingListLengths:
    """Lengths of the longest posting lists, sorted by signature. Others are treated as empty."""

    signatures: np.ndarray
    lengths: np.ndarray

    def of(self, signatures: np.ndarray) -> np.ndarray:
        """Look up the posting list length for each signature."""
        if not len(self.signatures):
            return np.zeros(len(signatures))
        idx = np.searchsorted(self.signatures, signatures).clip(
            max=len(self.signatures) - 1
        )
        return np.where(self.signatures[idx] == signatures, self.lengths[idx], 0)


def get_size_band(size: int, threshold_pct: int) -> SizeBand:
    """Return the band containing ``size``, given a Jaccard threshold in percent."""
    min_size = 1
    while (max_size := min_size * 100 // threshold_pct) < size:
        min_size = max_size + 1
    return SizeBand(
        min_size, max_size, max_size * (100 - threshold_pct) // threshold_pct + 1
    )


def index_signatures(elements: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return a set's index signatures: one per segment, plus a 1-deletion signature per element.

    Deletion signatures are bitwise complemented to distinguish them from segment signatures.
    """
    segment_sigs, deletion_sigs, _ = _compute_segment_signatures(
        elements, get_size_band(len(elements), threshold_pct)
    )
    return np.concatenate([segment_sigs, ~deletion_sigs])


def probe_signatures(
    elements: np.ndarray,
    threshold_pct: int,
    posting_lengths: PostingListLengths,
    size_limit: int,
) -> np.ndarray:
    """Return signatures that find every similar set no larger than this set or ``size_limit``."""
    size = len(elements)
    min_size = -(-size * threshold_pct // 100)
    max_size = min(size, size_limit)
    probes = []
    for band in {
        get_size_band(min_size, threshold_pct),
        get_size_band(max_size, threshold_pct),
    }:
        max_distance = (
            (size + min(max_size, band.largest))
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )
        segment_sigs, deletion_sigs, segment_ids = _compute_segment_signatures(
            elements, band
        )
        # Each lookup costs 1 plus the number of entries it returns.
        exact_cost = 1 + posting_lengths.of(segment_sigs)
        near_cost = (
            1
            + posting_lengths.of(~segment_sigs)
            + np.bincount(
                segment_ids, 1 + posting_lengths.of(deletion_sigs), len(segment_sigs)
            )
        )
        # Matches on an empty subset are coincidental, so probe those only as a last resort.
        segment_sizes = np.bincount(segment_ids, minlength=len(segment_sigs))
        exact_cost = exact_cost + _false_positive_cost(segment_sizes)
        near_cost = near_cost + _false_positive_cost(segment_sizes - 1)
        weights = allocate_probe_weights(exact_cost, near_cost, max_distance + 1)
        probes += [
            segment_sigs[weights >= 1],
            ~segment_sigs[weights == 2],
            deletion_sigs[weights[segment_ids] == 2],
        ]
    return np.concatenate(probes)


def allocate_probe_weights(
    exact_cost: np.ndarray, near_cost: np.ndarray, total: int
) -> np.ndarray:
    """Greedily allocate weights of 0, 1 or 2 that sum to ``total``, lowest marginal cost first."""
    marginal_costs = np.concatenate([exact_cost, np.maximum(exact_cost, near_cost)])
    cheapest = np.argsort(marginal_costs, kind="stable")[:total]
    return np.bincount(cheapest % len(exact_cost), minlength=len(exact_cost))


def _false_positive_cost(subset_sizes: np.ndarray) -> np.ndarray:
    """Estimate the cost of false positive matches for each subset size."""
    return np.where(subset_sizes > 0, 1 / subset_sizes.clip(min=1), np.inf)


def _compute_segment_signatures(
    elements: np.ndarray, band: SizeBand
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment signatures, and each element's 1-deletion signature and segment id."""
    segment_ids = (elements % band.segments).astype(np.int64)
    segment_sigs = mix64(
        np.arange(band.segments, dtype=np.uint64) + (band.smallest << 32)
    )
    np.add.at(segment_sigs, segment_ids, elements)
    return (
        segment_sigs.view(np.int64),
        (segment_sigs[segment_ids] - elements).view(np.int64),
        segment_ids,
    )
