"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd constant whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = False
    for column in columns:
        changed = column[1:] != column[:-1]
        is_boundary[1:-1] |= changed if changed.ndim == 1 else changed.any(axis=1)
    return np.flatnonzero(is_boundary)


def first_of_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Repeat the first value of each run for every row in that run."""
    return np.repeat(values[offsets[:-1]], np.diff(offsets))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes (zero-copy) and offsets of an Arrow binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each list's raw bytes as an Arrow binary value without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TopK:
    """Running top-k candidates for a batch of queries, with ties broken by smallest candidate id.

    Row ``i`` of ``scores`` and ``candidates`` holds the results of query ``i``, sorted by
    descending score. Unfilled slots have a score of ``-inf``.
    """

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.candidates = np.zeros((num_queries, k), np.int64)

    def offer(
        self, query_ids: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k results from parallel arrays of query ids, candidates and scores."""
        k = self.scores.shape[1]
        meets_cutoff = scores >= self.scores[query_ids, -1]
        affected_ids = np.unique(query_ids[meets_cutoff])
        query_ids = np.concatenate(
            [np.repeat(affected_ids, k), query_ids[meets_cutoff]]
        )
        candidates = np.concatenate(
            [self.candidates[affected_ids].ravel(), candidates[meets_cutoff]]
        )
        scores = np.concatenate(
            [self.scores[affected_ids].ravel(), scores[meets_cutoff]]
        )
        order = np.lexsort((candidates, -scores, query_ids))
        top_indices = order[
            np.searchsorted(query_ids[order], affected_ids)[:, None] + np.arange(k)
        ]
        self.scores[affected_ids], self.candidates[affected_ids] = (
            scores[top_indices],
            candidates[top_indices],
        )
