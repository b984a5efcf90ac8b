"""MinHash signatures and locality-sensitive hashing (LSH) banding tuned for a target recall."""

import math
from dataclasses import dataclass

import numpy as np

from reeltally.llm.arrays import MIX_A, mix64

MAX_HASHES = 64


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at this Jaccard similarity.

        Recall takes priority: ``max_hashes`` is exceeded if no banding within it meets the target.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")

        def build_banding(rows: int) -> Banding:
            band_match_prob = min(similarity**rows, recall)
            return cls(
                math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob)), rows
            )

        best = build_banding(1)
        while (candidate := build_banding(best.rows + 1)).hashes <= max_hashes:
            best = candidate
        return best

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the collision probability of two sets with this Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute a 64-bit key for each band (row) and each set ``hashes[start:end]`` (column).

        Different bands produce different keys. Every set must be non-empty.
        """
        keys = np.repeat(
            _generate_hash_constants(self.bands)[:, None], len(starts), axis=1
        )
        if not len(starts):
            return keys
        # Pad the array: ``reduceat`` needs every bound to be a valid index, including the last end.
        padded_hashes = np.append(hashes.astype(np.uint32), np.uint32(0))
        bounds = np.column_stack([starts, ends]).ravel()
        permuted = np.empty_like(padded_hashes)
        for index, multiplier in enumerate(
            _generate_hash_constants(self.hashes).astype(np.uint32) | 1
        ):
            np.multiply(padded_hashes, multiplier, out=permuted)
            band_keys = keys[index // self.rows]
            band_keys += np.minimum.reduceat(permuted, bounds)[::2]
            band_keys *= np.uint64(MIX_A)
        return keys


def _generate_hash_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64))
