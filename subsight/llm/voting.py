"""k-nearest-neighbor text classification using TF-IDF cosine similarity.

Each text is represented as a *bag*: its sorted marker term ids, one per occurrence. All other words
collapse into one extra term that is present in every text. As a result, texts without markers are
close to the examples without markers, and every text has neighbors.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from subsight.llm.block_max import TIE_TOLERANCE, BlockMaxIndex, SparseVector

Bag = tuple[int, ...]

# A neighbor's vote is weighted by 1 / (cosine distance + offset).
_DISTANCE_OFFSET = 0.25
# Keeps the log odds of a unanimous vote finite.
_SHARE_MARGIN = 0.02
_NEWTON_STEPS = 100


class Example(NamedTuple):
    """A labelled training example."""

    doc_id: int
    label: int
    bag: Bag


class Evidence(NamedTuple):
    """A neighboring example returned to explain a score."""

    doc_id: int
    toxic: int
    similarity: float


class KnnClassifier:
    """Distance-weighted k-NN classifier that outputs probabilities.

    Examples with identical bags share one point in the index. Examples tied at the k-th neighbor
    split the remaining votes evenly, so the result does not depend on their order.
    """

    def __init__(self, examples: Sequence[Example], idf: np.ndarray, k: int):
        self._idf, self._k = np.append(idf, 1.0), k
        self._curve = np.array([0.0, 1.0])
        groups: dict[Bag, list[Example]] = defaultdict(list)
        for example in sorted(examples):
            groups[example.bag].append(example)
        # Bags of similar length have similar weights, so this order tightens the block-max bounds.
        bags = sorted(groups, key=lambda bag: (len(bag), bag))
        self._point_of = {bag: point for point, bag in enumerate(bags)}
        self._first = [groups[bag][0] for bag in bags]
        self._copies = np.array([len(groups[bag]) for bag in bags])
        self._positives = np.array([sum(e.label for e in groups[bag]) for bag in bags])
        self._index = BlockMaxIndex(
            list(map(self.vector, bags)), self._copies, len(self._idf)
        )

    def vector(self, bag: Bag) -> SparseVector:
        """Return a bag's L2-normalized TF-IDF vector, using log-scaled term frequencies."""
        terms, counts = np.unique([*bag, len(self._idf) - 1], return_counts=True)
        weights = (1 + np.log(counts)) * self._idf[terms]
        return SparseVector(terms, weights / np.sqrt(weights @ weights))

    def score(self, bag: Bag, evidence: int) -> tuple[float, list[Evidence]]:
        """Return P(label = 1) and one example from each of the ``evidence`` nearest points."""
        points, similarity = self._index.nearest(self.vector(bag), self._k)
        log_odds = self._log_odds(
            similarity, self._copies[points], self._positives[points]
        )
        nearest = zip(
            points[:evidence], similarity[:evidence].clip(max=1).tolist(), strict=True
        )
        return (
            float(_sigmoid(self._curve @ [1, log_odds])),
            [
                Evidence(self._first[p].doc_id, self._first[p].label, sim)
                for p, sim in nearest
            ],
        )

    def calibrate(self, samples: Iterable[tuple[Example, Bag]]) -> None:
        """Fit Platt scaling on the leave-one-out scores of (example, query bag) pairs."""
        counts: dict[tuple[Bag, int, Bag], int] = defaultdict(int)
        for example, query_bag in samples:
            counts[example.bag, example.label, query_bag] += 1
        log_odds = []
        for indexed_bag, label, query_bag in sorted(counts):
            points, similarity = self._index.nearest(
                self.vector(query_bag), self._k + 1
            )
            is_held_out = points == self._point_of[indexed_bag]
            totals = self._copies[points] - is_held_out
            positives = self._positives[points]
            log_odds.append(
                self._log_odds(similarity, totals, positives - is_held_out * label)
            )
        labels, weights = np.array([(key[1], counts[key]) for key in sorted(counts)]).T
        self._curve = _fit_calibration_curve(np.array(log_odds), labels, weights)

    def _log_odds(
        self, similarity: np.ndarray, totals: np.ndarray, positives: np.ndarray
    ) -> float:
        if not totals.any():
            return 0.0
        cutoff = similarity[
            np.searchsorted(np.cumsum(totals), min(self._k, totals.sum()))
        ]
        closer = similarity > cutoff + TIE_TOLERANCE
        tied = abs(similarity - cutoff) <= TIE_TOLERANCE
        membership = closer + tied * min(
            1, (self._k - totals[closer].sum()) / totals[tied].sum()
        )
        weights = membership / (1 - similarity + _DISTANCE_OFFSET)
        vote_share = weights @ positives / (weights @ totals)
        return float(
            np.log((vote_share + _SHARE_MARGIN) / (1 - vote_share + _SHARE_MARGIN))
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_calibration_curve(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic intercept and slope, weakly regularized toward the uncalibrated vote."""
    inputs = np.column_stack([np.ones(len(log_odds)), log_odds])
    prior = np.array([0.0, 1.0])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probability = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probability - labels)) + coefficients - prior
        hessian = inputs.T * (
            weights * probability * (1 - probability)
        ) @ inputs + np.identity(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, abs(step).max())
    return coefficients
