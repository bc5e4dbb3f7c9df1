"""Gaussian (2-stable) locality-sensitive hashing of unit vectors, with query-directed multiprobe.

See Datar, Immorlica, Indyk and Mirrokni (2004) for the hash family, and Lv et al. (2007) and Joly
and Buisson (2008) for ranking perturbed buckets by their probability of containing a neighbour.
"""

import math
from dataclasses import dataclass

import numpy as np

from viewloom.llm.arrays import mix64

SLOT_WIDTH = 3.0
PERTURBATIONS = np.array([-1, 0, 1])


@dataclass(frozen=True)
class HashTables:
    """Per-table parameters of the LSH functions ``floor((direction . x + shift) / width)``."""

    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(
        cls, num_dims: int, num_tables: int, num_hashes: int, seed: int
    ) -> "HashTables":
        """Sample random hash tables. The same arguments give the same tables on every machine."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((num_tables, num_dims, num_hashes))
        return cls(directions, rng.uniform(0, SLOT_WIDTH, (num_tables, num_hashes)))

    def __len__(self) -> int:
        return len(self.shifts)

    def coarser(self) -> "HashTables":
        """Return the tables with two fewer hash functions. A table with none has one bucket."""
        return HashTables(self.directions[..., :-2], self.shifts[..., :-2])

    def buckets(self, table_idx: int, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in the given table."""
        keys = np.full(len(points), table_idx + 1, np.uint64)
        for slots in np.floor(self._positions(table_idx, points)).T:
            keys = _extend_hash_keys(keys, slots)
        return keys.view(np.int64)

    def probes(
        self, table_idx: int, queries: np.ndarray, count: int, cosine: float
    ) -> np.ndarray:
        """Return up to ``count`` buckets per query, ranked by probability of holding a neighbour.

        The projection of a neighbour with similarity ``cosine`` is normally distributed around
        ``cosine`` times the query's projection. Each hash may be perturbed by one slot. The
        probabilities multiply, so a beam search of width ``count`` finds the exact top buckets.
        """
        stddev = math.sqrt(1 - cosine**2) / SLOT_WIDTH
        keys = np.full((len(queries), 1), table_idx + 1, np.uint64)
        neg_log_probs = np.zeros((len(queries), 1), np.float32)
        for mean in self._positions(table_idx, cosine * queries).T[:, :, None]:
            slots = np.floor(mean) + PERTURBATIONS
            slot_probs = _normal_cdf((slots + 1 - mean) / stddev) - _normal_cdf(
                (slots - mean) / stddev
            )
            slot_costs = -np.log(slot_probs + 1e-12).astype(np.float32)
            neg_log_probs = (
                slot_costs[:, :, None] + neg_log_probs[:, None, :]
            ).reshape(len(queries), -1)
            top_idx = np.argsort(neg_log_probs, axis=1, kind="stable")[:, :count]
            slot_idx, prefix_idx = np.divmod(top_idx, keys.shape[1])
            keys = _extend_hash_keys(
                np.take_along_axis(keys, prefix_idx, 1), slots[:, :1] + slot_idx
            )
            neg_log_probs = np.take_along_axis(neg_log_probs, top_idx, 1)
        return keys.view(np.int64)

    def _positions(self, table_idx: int, points: np.ndarray) -> np.ndarray:
        return (
            points @ self.directions[table_idx] + self.shifts[table_idx]
        ) / SLOT_WIDTH


def _extend_hash_keys(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return mix64(mix64(keys) + slots.astype(np.int64).view(np.uint64))


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to three decimal places."""
    return (1 + np.tanh(math.sqrt(2 / math.pi) * (z + 0.044715 * z**3))) / 2
