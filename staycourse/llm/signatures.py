"""b-bit MinHash signatures (Li and König, 2010) and pairwise document comparison within a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from staycourse.llm.batches import (
    distinct,
    lists_to_matrix,
    rolling_hashes,
    word_hashes,
)

SHINGLES_PER_BATCH = 1024
MISS_PROBABILITY = 1e-8

SKETCH_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MinHash:
    """Computes shingle sets and signatures, and compares them against a Jaccard threshold.

    With 40 bands of 5 hashes, a pair at exactly 80 percent similarity shares no band with a
    probability of about one in eight million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_minima: int = 5
    bits: int = 2
    seed: int = 42

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_minima

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=self.minima, dtype=np.uint64
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return distinct shingle hashes after ASCII lowercasing. A short text is one shingle."""
        words = word_hashes(text.lower())[0]
        return distinct(
            rolling_hashes(words, min(self.shingle_words, max(len(words), 1)))
        )

    def sketch(self, text: bytes) -> dict[str, object]:
        """Compute a text's shingle count, shingle set digest, band keys and b-bit signature."""
        shingles = self.shingles(text)
        multipliers = self._multipliers.astype(np.uint32) | 1
        min_hashes = np.full(self.minima, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            values = (shingles[start : start + SHINGLES_PER_BATCH] >> 32).astype(
                np.uint32
            )
            permuted = values[:, None] * multipliers
            permuted ^= permuted >> 12
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Pack each bit plane into its own 64-bit words, so that one XOR compares 64 hashes.
        planes = np.zeros((self.bits, math.ceil(self.minima / 64) * 64), np.uint8)
        planes[:, : self.minima] = min_hashes >> np.arange(self.bits)[:, None] & 1
        bands = (min_hashes * self._multipliers).reshape(self.bands, -1).sum(axis=1)
        return {
            "n_shingles": len(shingles),
            "set_digest": xxhash.xxh3_128_digest(shingles),
            "bands": bands.view(np.int64),
            "signature": np.packbits(planes).view(np.int64),
        }

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a Jaccard estimate, correcting for b-bit hash collisions."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.minima - p_collision) / (1 - p_collision)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``signature`` and each of ``others``."""
        planes = (
            (others ^ signature).view(np.uint64).reshape(len(others), self.bits, -1)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.minima - n_mismatches)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair.

        A pair at the Jaccard threshold falls below it with at most ``MISS_PROBABILITY``.
        """
        n = self.minima
        p_match = 1 - (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n)
        )
        return self._corrected(
            sum(tail <= MISS_PROBABILITY for tail in accumulate(pmf))
        )

    def links(self, shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the sets in ``others`` that match ``shingles``.

        A match has an exact Jaccard similarity at or above the threshold. No set may be empty.
        """
        sizes = np.array([len(other) for other in others])
        flattened = np.concatenate(others)
        is_shared = (
            shingles.take(shingles.searchsorted(flattened), mode="clip") == flattened
        )
        n_shared = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
        return 100 * n_shared >= self.min_percent * (len(shingles) + sizes - n_shared)


class Tile:
    """Compares documents pairwise, either within one block or between two blocks.

    ``roots`` maps each row to the index of the first row it is known to be connected to.
    """

    def __init__(self, rows: pa.RecordBatch, minhash: MinHash):
        self._rows, self._minhash = rows, minhash
        self._bands = lists_to_matrix(rows["bands"])
        self._signatures = lists_to_matrix(rows["signature"])
        is_single_block = rows["low"][0] == rows["high"][0]
        self._sides = (
            np.arange(len(rows)) if is_single_block else rows["block"].to_numpy()
        )
        labels = np.unique_all(rows["label"].to_numpy())
        self.roots = labels.indices[labels.inverse_indices]

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the indices of its candidate matches.

        Candidates are later, unconnected rows that share a band and pass the signature filter.
        """
        for row in range(len(self.roots) - 1):
            later = slice(row + 1, None)
            needs_comparison = (self.roots[later] != self.roots[row]) & (
                self._sides[later] != self._sides[row]
            )
            candidates = row + 1 + np.flatnonzero(needs_comparison)
            candidates = candidates[
                (self._bands[candidates] == self._bands[row]).any(axis=1)
            ]
            if len(candidates):
                estimates = self._minhash.estimate(
                    self._signatures[row], self._signatures[candidates]
                )
                candidates = candidates[estimates >= self._minhash.least_estimate]
            if len(candidates):
                yield row, candidates

    def has_candidate(self) -> np.ndarray:
        """Return a mask of the rows that have a candidate to verify on full shingle sets."""
        mask = np.zeros(len(self.roots), bool)
        for row, candidates in self._candidates():
            mask[row] = mask[candidates] = True
        return mask

    def connect(self) -> None:
        """Verify candidates by exact Jaccard similarity of ``text``, and merge matches' roots."""
        get_shingles = cache(
            lambda row: self._minhash.shingles(self._rows["text"][row].as_py())
        )
        for row, candidates in self._candidates():
            is_match = self._minhash.links(
                get_shingles(row), list(map(get_shingles, candidates.tolist()))
            )
            if is_match.any():
                roots_to_merge = self.roots[np.append(candidates[is_match], row)]
                self.roots[np.isin(self.roots, roots_to_merge)] = roots_to_merge.min()
