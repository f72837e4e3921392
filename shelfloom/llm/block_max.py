"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are partitioned into blocks, and each term's maximum weight is stored per block.
This gives an upper bound on a query's score in a block without reading its postings. Blocks are
scored in descending order of upper bound until no remaining block can change the query's top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfloom.llm.arrays import (
    TopK,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

BLOCK_SIZE = 64

# Round scores and bounds so that ties do not depend on summation order.
_DECIMALS = 12


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format, with positive weights and ascending terms in each row."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """Postings sorted by term and vector. A *segment* is one term's postings in one block."""

    def __init__(self, vectors: SparseRows) -> None:
        self._blocks = len(vectors) // BLOCK_SIZE + 1
        order = np.argsort(vectors.terms, kind="stable")
        blocks, self._places = np.divmod(
            parent_indices(vectors.offsets)[order], BLOCK_SIZE
        )
        self._weights = vectors.weights[order]
        keys = vectors.terms[order] * self._blocks + blocks
        self._segment_offsets = run_offsets(keys)
        self._segment_keys = keys[self._segment_offsets[:-1]]
        self._segment_maxima = np.maximum.reduceat(
            self._weights, self._segment_offsets[:-1]
        )

    def search(self, queries: SparseRows, k: int) -> tuple[TopK, int]:
        """Return each query's top ``k`` positive inner products and the number of blocks scored."""
        bounds = self._bounds(queries)
        top_k = TopK(len(queries), k)
        active_ids = np.arange(len(queries))
        num_scored = 0
        while len(active_ids):
            blocks = bounds[active_ids].argmax(axis=1)
            max_bounds = bounds[active_ids, blocks]
            kth_scores = top_k.scores[active_ids, -1]
            can_win_tie = (max_bounds == kth_scores) & (
                blocks * BLOCK_SIZE < top_k.candidates[active_ids, -1]
            )
            can_improve = (max_bounds > 0) & ((max_bounds > kth_scores) | can_win_tie)
            active_ids = active_ids[can_improve]
            blocks = blocks[can_improve]
            bounds[active_ids, blocks], num_scored = 0, num_scored + len(active_ids)

            scores = self._score(queries.take(active_ids), blocks)
            rows, positions = np.nonzero(scores)
            top_k.offer(
                active_ids[rows],
                blocks[rows] * BLOCK_SIZE + positions,
                scores[rows, positions],
            )
        return top_k, num_scored

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the score for each query and block."""
        starts, counts = self._segments(queries.terms * self._blocks, self._blocks)
        segments = concat_ranges(starts, counts)
        blocks = self._segment_keys[segments] % self._blocks
        return _accumulate(
            queries, counts, blocks, self._segment_maxima[segments], self._blocks
        )

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with the vectors in its corresponding block."""
        keys = queries.terms * self._blocks + blocks[parent_indices(queries.offsets)]
        segments, segment_counts = self._segments(keys, 1)
        starts = self._segment_offsets[segments]
        counts = self._segment_offsets[segments + segment_counts] - starts
        postings = concat_ranges(starts, counts)
        positions = self._places[postings]
        weights = self._weights[postings]
        return _accumulate(queries, counts, positions, weights, BLOCK_SIZE)

    def _segments(self, keys: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the segments in each range ``[key, key + span)``."""
        starts = np.searchsorted(self._segment_keys, keys)
        return starts, np.searchsorted(self._segment_keys, keys + span) - starts


def _accumulate(
    queries: SparseRows,
    counts: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    """Multiply each query entry by its next ``counts`` weights and sum by query and column."""
    flat_indices = (
        np.repeat(parent_indices(queries.offsets) * num_columns, counts) + columns
    )
    sums = np.bincount(
        flat_indices,
        np.repeat(queries.weights, counts) * weights,
        len(queries) * num_columns,
    )
    return sums.round(_DECIMALS).reshape(-1, num_columns)
