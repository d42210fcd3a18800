"""Binary quantization of randomly rotated vectors, with error-bounded inner product estimates.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024). A vector's residual from the centroid is rotated and
quantized to its sign bits. With u the normalized residual and c the normalized sign vector,
<c, q> / <c, u> is an unbiased estimator of <u, q> with a standard error of
|q| * sqrt((1 - <c, u>^2) / (D - 1)) / <c, u> in D dimensions.
"""

from typing import NamedTuple

import numpy as np

_QUERY_BATCH_SIZE = 64


class QuantizedVectors(NamedTuple):
    """A centroid plus each vector's packed sign ``bits``, ``scale`` and standard ``error``."""

    centroid: np.ndarray
    bits: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def random_rotation(dim: int, seed: int) -> np.ndarray:
    """Return a random rotation with orthonormal rows, padding the output to a multiple of 64."""
    padded_dim = -(-dim // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(padded_dim, dim)))
    return (q * np.sign(r.diagonal())).T


def encode(vectors: np.ndarray, rotation: np.ndarray) -> QuantizedVectors:
    """Quantize vectors relative to their centroid."""
    centroid = vectors.mean(axis=0)
    residuals = (vectors - centroid) @ rotation
    dim = residuals.shape[1]
    squared_norm = (residuals * residuals).sum(axis=1)
    l1_norm = abs(residuals).sum(axis=1)
    scale = squared_norm / np.where(l1_norm > 0, l1_norm, 1)
    error = np.sqrt((dim * scale * scale - squared_norm).clip(min=0) / (dim - 1))
    return QuantizedVectors(centroid, np.packbits(residuals > 0, axis=1), scale, error)


def search_top_k(
    codes: QuantizedVectors,
    vectors: np.ndarray,
    queries: np.ndarray,
    lower_bounds: np.ndarray,
    rotation: np.ndarray,
    k: int,
    z_score: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each query's top-k row indices and exact inner products, highest score first.

    The top k candidates by estimate are scored exactly to set a pruning threshold. Other vectors
    are scored only if their estimate plus ``z_score`` standard errors reaches that threshold. Ties
    go to the lower row index. If a query's entry in ``lower_bounds`` is higher, it is used as the
    threshold instead, and results that score below it may not be in the true top k.
    """
    decoded = (2.0 * np.unpackbits(codes.bits, axis=1) - 1) * codes.scale[:, None]
    k = min(k, len(vectors))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch, batch_bounds = (
            arr[start : start + _QUERY_BATCH_SIZE] for arr in (queries, lower_bounds)
        )
        estimates = batch @ rotation @ decoded.T + (batch @ codes.centroid)[:, None]
        for query, lower_bound, estimate in zip(
            batch, batch_bounds, estimates, strict=True
        ):
            is_candidate = estimate >= np.partition(estimate, -k)[-k]
            threshold = max(
                lower_bound,
                np.partition(_exact_inner_products(vectors[is_candidate], query), -k)[
                    -k
                ],
            )
            upper_bounds = estimate + z_score * np.sqrt(query @ query) * codes.error
            row_indices = np.flatnonzero(is_candidate | (upper_bounds >= threshold))
            scores = _exact_inner_products(vectors[row_indices], query)
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append((row_indices[top_k], scores[top_k]))
    return results


def _exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products with a fixed summation order so identical vectors tie exactly."""
    return np.einsum("ij,j->i", vectors, query)
