"""Shifted Hilbert curves over projected vectors, and exact cosine ranking within one block."""

from dataclasses import dataclass

import numpy as np

AXES = 15
AXIS_BITS = 4
ROUNDING_TOLERANCE = 1e-12


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # XOR each bit with the previous output bit to decode the Gray code.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so squaring stays within range."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit length."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Curve:
    """A projection of unit vectors onto a shifted grid whose cells are ordered by a Hilbert curve."""

    projection: np.ndarray
    offset: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Draw orthogonal axes, scale each by the sample's standard deviation, and add a random shift."""
        dimension = sample.shape[1]
        axes = np.linalg.qr(rng.normal(size=(dimension, min(AXES, dimension))))[0]
        projected = l2_normalize(sample) @ axes
        scale = 1 / (8 * np.maximum(projected.std(axis=0), 1e-9))
        shift = rng.uniform(-1 / 32, 1 / 32, len(scale))
        return cls(axes * scale, 0.5 + shift - projected.mean(axis=0) * scale)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each unit vector."""
        bits = min(AXES * AXIS_BITS // len(self.offset), 20)
        cells = np.floor((unit_vectors @ self.projection + self.offset) * 2**bits)
        return hilbert_index(cells.clip(0, 2**bits - 1), bits)


def top_k_cosine(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and cosine scores for each query's top ``k`` matches.

    A matrix product shortlists the pairs allowed by ``candidate_mask``. These are rescored pair by
    pair, so scores do not depend on the other vectors in the block. Ties go to the smaller id.
    """
    approx_scores = np.where(
        candidate_mask, l2_normalize(queries) @ l2_normalize(vectors).T, -np.inf
    )
    kth = max(len(vectors) - k, 0)
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth, None]
    query_idx, vector_idx = np.nonzero(
        candidate_mask & (approx_scores >= cutoffs - ROUNDING_TOLERANCE)
    )
    queries = rescale_vectors(queries)
    vectors = rescale_vectors(vectors)
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), len(vectors)):
        chunk = slice(start, start + len(vectors))
        left = queries[query_idx[chunk]]
        right = vectors[vector_idx[chunk]]
        norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
            (right * right).sum(axis=1)
        )
        scores[chunk] = (left * right).sum(axis=1) / norm_products
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]
