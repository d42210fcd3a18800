"""Exact top-k search by inner product over sparse, non-negative vectors.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All posting
lists are split at the same block boundaries and store their maximum weight per block. These maxima
give an upper bound on a query's score in each block. Blocks are scored in descending order of upper
bound, stopping once all remaining bounds are below the k-th best score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from subsight.llm.arrays import expand_ranges

# Scores within this tolerance are tied, so floating-point summation order does not break ties.
TIE_TOLERANCE = 1e-12


class SparseVector(NamedTuple):
    """A sparse vector of distinct term ids and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index of one or more points, each representing ``counts`` identical vectors."""

    def __init__(
        self,
        points: Sequence[SparseVector],
        counts: np.ndarray,
        terms: int,
        block_size: int = 64,
    ):
        self._copies = counts
        self._block_size = block_size
        self._blocks = -(-len(points) // block_size)
        term_ids = np.concatenate([point.terms for point in points]).astype(np.int64)
        order = np.argsort(term_ids, kind="stable")
        self._point = np.repeat(np.arange(len(points)), [len(p.terms) for p in points])[
            order
        ]
        self._weight = np.concatenate([point.weights for point in points])[order]

        # A cell holds the postings of one (term, block) pair.
        posting_cells = term_ids[order] * self._blocks + self._point // block_size
        cells, starts = np.unique(posting_cells, return_index=True)
        self._cell_block = cells % self._blocks
        self._cell_max = np.maximum.reduceat(self._weight, starts)
        self._cell_postings = np.append(starts, len(posting_cells))
        self._term_cells = np.searchsorted(cells, np.arange(terms + 1) * self._blocks)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the points and scores of the top k vectors, including ties, highest score first.

        Points that share no term with the query are never returned.
        """
        cell_offsets = self._term_cells
        term_idx, cells = expand_ranges(
            cell_offsets[query.terms], cell_offsets[query.terms + 1]
        )
        blocks = self._cell_block[cells]
        weights = query.weights[term_idx]
        bounds = np.bincount(blocks, weights * self._cell_max[cells], self._blocks)
        block_order = np.argsort(-bounds, kind="stable")
        ranks = np.argsort(block_order)[blocks]

        points = np.empty(0, np.int64)
        scores = np.empty(0)
        cutoff = 2 * TIE_TOLERANCE
        visited = 0
        while (
            visited < self._blocks
            and bounds[block_order[visited]] >= cutoff - TIE_TOLERANCE
        ):
            # Score blocks in growing batches to keep the number of iterations logarithmic.
            stop = 4 * visited + 4
            mask = (
                (visited <= ranks)
                & (ranks < stop)
                & (bounds[blocks] >= cutoff - TIE_TOLERANCE)
            )
            batch_points, batch_scores = self._score(cells[mask], weights[mask])
            points = np.append(points, batch_points)
            scores = np.append(scores, batch_scores)
            order = np.lexsort((points, -scores))
            kth = np.searchsorted(np.cumsum(self._copies[points[order]]), k)
            cutoff = scores[order[kth]] if kth < len(order) else cutoff
            top_idx = order[scores[order] >= cutoff - TIE_TOLERANCE]
            points = points[top_idx]
            scores = scores[top_idx]
            visited = stop
        return points, scores

    def _score(
        self, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cell, posting = expand_ranges(
            self._cell_postings[cells], self._cell_postings[cells + 1]
        )
        points, inverse = np.unique(self._point[posting], return_inverse=True)
        return points, np.bincount(inverse, weights[cell] * self._weight[posting])
