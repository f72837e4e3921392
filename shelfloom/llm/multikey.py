"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all active partitions."""

from __future__ import annotations

import numpy as np

from shelfloom.llm.arrays import sizes_to_offsets, concat_ranges


def pack_uint64(strings: np.ndarray) -> np.ndarray:
    """Pack byte rows into order-preserving 64-bit words, so one comparison covers 8 bytes."""
    n_rows, width = strings.shape
    padded = np.zeros((n_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    return padded.view("<u8").byteswap(inplace=True)


def multikey_quicksort(keys: np.ndarray, runs: np.ndarray | None = None) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` lexicographically. The sort is stable.

    Each partition is split three ways on one column, and only rows equal to the pivot advance to
    the next column. Shared prefixes are therefore read once, and the rest of a unique row is skipped.
    If ``runs`` gives the offsets of non-empty runs of rows, each run is sorted independently.
    """
    n_rows, width = keys.shape
    order = np.arange(n_rows)
    if n_rows < 2 or width == 0:
        return order
    # Pivot selection affects only the running time, not the result.
    rng = np.random.default_rng(0)
    # Concatenated row indices of all active partitions, and their current keys.
    rows, current = np.arange(n_rows), keys[:, 0].copy()
    # Track the output offset, size and current column of each active partition.
    runs = np.array([0, n_rows]) if runs is None else runs
    starts = runs[:-1]
    sizes = np.diff(runs)
    columns = np.zeros(len(runs) - 1, np.int64)

    while len(rows):
        offsets = sizes_to_offsets(sizes)
        a, b, c = current[offsets[:-1] + (rng.random((3, 1)) * sizes).astype(np.int64)]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        less, equal, greater = (
            np.flatnonzero(mask)
            for mask in (current < pivots, current == pivots, current > pivots)
        )
        n_less, n_equal = (
            np.diff(np.searchsorted(idx, offsets)) for idx in (less, equal)
        )
        current[equal] = keys[
            rows[equal], np.repeat(np.minimum(columns + 1, width - 1), n_equal)
        ]

        regrouped = np.concatenate([less, equal, greater])
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        columns = np.concatenate([columns, columns + 1, columns])

        is_active = (sizes > 1) & (columns < width)
        is_active_row = np.repeat(is_active, sizes)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        active = np.flatnonzero(is_active)
        order[concat_ranges(starts[finished], sizes[finished])] = rows[
            regrouped[~is_active_row]
        ]
        regrouped = regrouped[is_active_row]
        rows, current = rows[regrouped], current[regrouped]
        starts = starts[active]
        sizes = sizes[active]
        columns = columns[active]
    return order
