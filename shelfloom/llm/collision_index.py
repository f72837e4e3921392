"""Query-aware LSH with collision counting (Huang et al.: QALSH, 2015) for inner product search.

Each hash function is a random projection stored as a sorted array. A vector *collides* with a query
if it falls in a window around the query's projection. Widening the windows with the search radius
replaces rehashing with wider buckets, and only vectors above the collision threshold are verified.

The vectors in a window are the difference of two prefix bitsets. Collisions are counted directly on
the bitsets, so each word operation processes 64 vectors.

Inner product search is reduced to distance search on the unit sphere: vectors are divided by the
maximum norm and padded to unit norm with an extra coordinate, which is 0 for queries (Neyshabur and
Srebro, 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np

from shelfloom.llm.arrays import TopK

# Window half-width, in standard deviations of the projection of a vector at the search radius.
_HALF_WIDTH = 1.5
_MIN_RADIUS = 1e-3
# Maximum number of steps per sorted array. Windows are rounded outward to step boundaries.
_STEPS = 254
_COUNTER_BATCH_SIZE = 1 << 19
_VERIFY_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    Attributes:
        projections: Number of hash functions. More projections separate near and far vectors better.
        margin: Number of standard deviations the collision threshold lies below the mean count of
            a vector at the radius. A larger margin improves recall but verifies more candidates.
        growth: Radius multiplier applied while too few neighbours lie within the radius.
        fine_growth: Multiplier used once the first neighbours are found, as many more are close by.
        seed: Random seed for the projections.
    """

    projections: int = 128
    margin: float = 1.25
    growth: float = 1.2
    fine_growth: float = 1.08
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(_HALF_WIDTH / math.sqrt(2))
        std = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(math.floor(self.projections * collision_prob - self.margin * std), 0)

    def directions(self, dimension: int) -> np.ndarray:
        """Return stacked random rotations, scaled so a unit vector projects with variance 1."""
        rng = np.random.default_rng(self.seed)
        width = min(dimension, self.projections)
        shape = math.ceil(self.projections / width), dimension, width
        rotations = np.linalg.qr(rng.standard_normal(shape))[0]
        return np.hstack(rotations)[:, : self.projections].T * math.sqrt(dimension)


class CollisionIndex:
    """Sorted projections of a block of non-zero vectors. Uses 40 bytes per projected value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig) -> None:
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        norms = _lengths(vectors)
        self._longest = norms.max()
        padding = np.sqrt(1 - (norms / self._longest) ** 2)
        self._directions = config.directions(vectors.shape[1] + 1)
        projected = (
            self._directions @ np.column_stack([vectors / self._longest, padding]).T
        )
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._step = math.ceil(len(ids) / _STEPS)
        self._before = [_prefix_bitsets(row, self._step) for row in order]

    def search(self, ids: np.ndarray, queries: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with each query's neighbours and return the number of vectors verified.

        A query stops once its radius covers its k-th best result, possibly from an earlier block.
        """
        batch_size = max(_COUNTER_BATCH_SIZE // len(self._ids), 1)
        norms = _lengths(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T

        def get_required_radii(active: np.ndarray) -> np.ndarray:
            cosines = top_k.scores[active, -1] / norms[active] / self._longest
            return np.maximum(np.sqrt(2 - 2 * np.minimum(cosines, 1)), _MIN_RADIUS)

        active = np.arange(len(ids))
        radii = np.nan_to_num(get_required_radii(active), posinf=self._first_radius())
        verified = np.zeros((len(ids), math.ceil(len(self._ids) / 64)), np.uint64)
        while len(active):
            starts, ends = self._windows(centres[:, active], radii)
            for batch_start in range(0, len(active), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                candidates = self._frequent(starts[:, batch], ends[:, batch])
                rows, vector_idx = _find_set_bits(candidates & ~verified[active[batch]])
                verified[active[batch]] |= candidates
                self._verify(ids, queries, active[batch][rows], vector_idx, top_k)
            required = get_required_radii(active)
            unfinished = (radii < required) & (ends - starts < len(self._ids)).any(
                axis=0
            )
            is_partial = np.isfinite(top_k.scores[active, 0]) & np.isinf(required)
            growth = np.where(
                is_partial, self._hashing.fine_growth, self._hashing.growth
            )
            active, radii = (
                active[unfinished],
                np.minimum(radii * growth, required)[unfinished],
            )
        return int(np.bitwise_count(verified).sum())

    def _first_radius(self) -> float:
        """Return the initial radius, at which a typical window covers half of a sorted array.

        This is too narrow for distant vectors to reach the collision threshold.
        """
        lower, upper = self._sorted[:, [len(self._ids) // 4, len(self._ids) * 3 // 4]].T
        return max(np.median(upper - lower) / math.sqrt(2) / _HALF_WIDTH, _MIN_RADIUS)

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end index of each query's window in each sorted array."""
        deltas = np.array([-_HALF_WIDTH, _HALF_WIDTH])[:, None] * radii
        bounds = [
            row.searchsorted(centre + deltas)
            for row, centre in zip(self._sorted, centres)
        ]
        starts, ends = np.array(bounds).swapaxes(0, 1)
        return starts, ends

    def _frequent(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a bitset per query of the vectors whose collision count exceeds the threshold."""
        steps = zip(self._before, starts // self._step, -(-ends // self._step))
        windows = (
            prefix.take(end, 0) ^ prefix.take(start, 0) for prefix, start, end in steps
        )
        return bits_above_count_threshold(self._hashing.threshold, windows)

    def _verify(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        top_k: TopK,
    ) -> None:
        not_self = ids[query_idx] != self._ids[vector_idx]
        query_idx = query_idx[not_self]
        vector_idx = vector_idx[not_self]
        scores = np.empty(len(query_idx))
        step = max(_VERIFY_BATCH_SIZE // queries.shape[1], 1)
        for start in range(0, len(query_idx), step):
            batch = slice(start, start + step)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self._vectors[vector_idx[batch]]
            )
        top_k.offer(query_idx, self._ids[vector_idx], scores)


def bits_above_count_threshold(
    threshold: int, bitsets: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the bits set in more than ``threshold`` of the bitsets. Requires at least one bitset.

    Carry-save adders produce the binary digits of all counts, least significant first, and each
    digit is compared with the corresponding digit of the threshold as it is produced.
    """
    above = zero = np.uint64(0)
    while bitsets:
        addends, carries = iter(bitsets), []
        digit = next(addends)
        for left, right in zip_longest(addends, addends, fillvalue=zero):
            half_sum = left ^ right
            carries.append(left & right | half_sum & digit)
            digit = digit ^ half_sum
        above = digit & above if threshold % 2 else digit | above
        bitsets, threshold = carries, threshold // 2
    return np.zeros_like(above) if threshold else above


def _prefix_bitsets(order: np.ndarray, step: int) -> np.ndarray:
    """Build a bitset of the vectors preceding each step boundary in a sorted array."""
    bitsets = np.zeros(
        (math.ceil(len(order) / step) + 1, math.ceil(len(order) / 64)), np.uint64
    )
    flat_idx = (np.arange(len(order)) // step + 1) * bitsets.shape[1] + order // 64
    np.add.at(bitsets.ravel(), flat_idx, np.uint64(1) << (order % 64).astype(np.uint64))
    return np.bitwise_or.accumulate(bitsets)


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of each set bit."""
    rows, words = np.nonzero(bitsets)
    bits = np.unpackbits(bitsets[rows, words].view(np.uint8), bitorder="little")
    nonzero_idx, bit_offsets = np.divmod(np.flatnonzero(bits.view(bool)), 64)
    return rows[nonzero_idx], words[nonzero_idx] * 64 + bit_offsets


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
