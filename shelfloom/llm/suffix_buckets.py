"""Range-partition suffixes into sorted buckets and find the duplicate windows in each.

Results are *spans*: rows of (document id, checksum, start offset, end offset).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from shelfloom.llm.arrays import first_of_run, parent_indices, run_offsets
from shelfloom.llm.multikey import pack_uint64, multikey_quicksort
from shelfloom.llm.suffixes import (
    ALONE,
    CHECKSUM,
    DOC,
    FAR,
    NEAR,
    START,
    Suffixes,
    as_strings,
    prefix_length,
)

# A prefix that occurs this often in the sample could skew a bucket on its own.
_HOT_PREFIX_THRESHOLD = 8
_EXPAND_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Splitters:
    """Bucket boundaries for range-partitioning suffixes.

    Suffixes are partitioned by prefix, so all windows that could match land in the same bucket. To
    avoid skew, suffixes with a hot prefix (``crowded``) are expanded to one row per window, keyed
    by the full window and then its origin, so that even a single string can span many buckets.
    """

    crowded: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def from_sample(sample: Suffixes, num_buckets: int) -> Splitters:
        """Compute boundaries for about ``num_buckets`` buckets, or more given hot prefixes."""
        prefixes, counts = np.unique(sample.leads, return_counts=True)
        hot_prefixes = prefixes[counts >= _HOT_PREFIX_THRESHOLD]
        is_hot = np.isin(sample.leads, hot_prefixes)
        expanded_keys = _full_keys(sample.take(np.flatnonzero(is_hot)).unbundled())
        keys = np.concatenate([expanded_keys, sample.leads[~is_hot]])
        windows_per_anchor = (sample.window - prefix_length(sample.window)) / 2 + 1
        weights = np.where(
            np.arange(len(keys)) < len(expanded_keys), windows_per_anchor, 1
        )
        order = np.argsort(keys)
        bucket_ids = np.cumsum(weights[order]) * num_buckets // (len(keys) + 1)
        return Splitters(
            hot_prefixes, np.unique(keys[order[run_offsets(bucket_ids)[1:-1]]])
        )

    def deal(
        self, suffixes: Suffixes, range_size: int
    ) -> Iterator[tuple[int, Suffixes]]:
        """Partition into ranges of ``range_size`` buckets, yielding (first bucket id, suffixes)."""
        prefixes = suffixes.leads
        is_expanded = suffixes.origin[:, ALONE] == 1
        is_hot = _places(self.crowded, prefixes, "right") > _places(
            self.crowded, prefixes, "left"
        )
        regular_rows = np.flatnonzero(~is_expanded & ~is_hot)
        yield from self._by_range(
            suffixes, regular_rows, prefixes[regular_rows], range_size
        )

        hot_rows = np.flatnonzero(~is_expanded & is_hot)
        batches = np.array_split(hot_rows, len(hot_rows) // _EXPAND_BATCH_SIZE + 1)
        expanded = (suffixes.take(batch).unbundled() for batch in batches)
        for chunk in chain([suffixes.take(np.flatnonzero(is_expanded))], expanded):
            yield from self._by_range(
                chunk, np.arange(len(chunk)), _full_keys(chunk), range_size
            )

    def on_boundary(self, bucket: int, suffixes: Suffixes) -> Suffixes:
        """Return the bucket's expanded windows that may have duplicates in adjacent buckets."""
        expanded = suffixes.take(np.flatnonzero(suffixes.origin[:, ALONE]))
        boundary_keys = self.bounds[max(bucket - 1, 0) : bucket + 1].astype(
            f"S{suffixes.window}"
        )
        return expanded.take(
            np.flatnonzero(np.isin(as_strings(expanded.ahead), boundary_keys))
        )

    def _by_range(
        self, suffixes: Suffixes, rows: np.ndarray, keys: np.ndarray, range_size: int
    ) -> Iterator[tuple[int, Suffixes]]:
        bucket_ids = _places(self.bounds, keys, "right") // range_size * range_size
        # Sort by document id within each group so that the origins compress well.
        order = np.lexsort((suffixes.origin[rows, DOC], bucket_ids))
        for start, end in pairwise(run_offsets(bucket_ids[order])):
            yield int(bucket_ids[order[start]]), suffixes.take(rows[order[start:end]])


def sort_and_deduplicate(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Sort the suffixes and split off, as spans, those that also occur in an earlier document."""
    order, is_duplicate = _sort_order_and_duplicates(suffixes)
    return suffixes.take(order[~is_duplicate]), covered_spans(
        suffixes.take(order[is_duplicate])
    )


def deduplicate(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Deduplicate like :func:`sort_and_deduplicate`, but preserve the input order.

    Most suffixes have a unique prefix, so they cannot be duplicates and need not be compared.
    """
    candidate_rows = np.flatnonzero(
        pd.Index(suffixes.lead_hashes).duplicated(keep=False)
    )
    order, is_duplicate = _sort_order_and_duplicates(suffixes.take(candidate_rows))
    duplicate_rows = candidate_rows[order[is_duplicate]]
    remaining_rows = np.delete(np.arange(len(suffixes)), duplicate_rows)
    return suffixes.take(remaining_rows), covered_spans(suffixes.take(duplicate_rows))


def repeated_windows(suffixes: Suffixes) -> np.ndarray:
    """Return the spans of windows that also occur in an earlier document. Input must be sorted.

    Identical windows start at the same offset before their anchors. For each offset, longest
    common prefix (LCP) lengths give the runs of suffixes that match from the anchor on. The bytes
    before the anchor are then compared within each run.
    """
    mismatches = suffixes.ahead[1:] != suffixes.ahead[:-1]
    lcp = np.zeros(len(suffixes) + 1, np.int64)
    lcp[1:-1] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.window
    )
    candidates = np.flatnonzero(
        np.maximum(lcp[:-1], lcp[1:]) >= prefix_length(suffixes.window)
    )
    origin = suffixes.origin[candidates]
    behind = suffixes.behind[candidates]
    lcp = lcp[candidates]

    spans, max_lookback = [], behind.shape[1]
    for lookback in range(max_lookback + 1):
        rows = np.flatnonzero(
            (origin[:, NEAR] <= lookback) & (lookback <= origin[:, FAR])
        )
        run_ids = np.cumsum(lcp < suffixes.window - lookback)[rows]
        is_multi_doc = _has_multiple_docs(origin[rows, DOC], run_offsets(run_ids))
        rows = rows[is_multi_doc]
        run_ids = run_ids[is_multi_doc]
        keys = pack_uint64(behind[rows, max_lookback - lookback :])
        order = multikey_quicksort(keys, run_offsets(run_ids))
        rows = rows[order]
        duplicates = origin[
            rows[_has_earlier_doc(origin[rows, DOC], run_offsets(run_ids, keys[order]))]
        ]
        spans.append(_spans(duplicates, lookback, suffixes.window - lookback))
    return np.concatenate(spans)


def covered_spans(suffixes: Suffixes) -> np.ndarray:
    """Return one span per suffix, covering all the windows it represents."""
    origin = suffixes.origin
    return _spans(origin, origin[:, FAR], suffixes.window - origin[:, NEAR])


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort and merge overlapping or adjacent spans, grouped by all but the last two columns."""
    spans = spans[np.lexsort(spans[:, -2::-1].T)]
    # Shift each text into its own offset range so that one running maximum covers all texts.
    shifts = parent_indices(run_offsets(spans[:, :-2])) << 32
    max_ends = np.maximum.accumulate(spans[:, -1] + shifts)
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (spans[:, -2] + shifts)[1:] > max_ends[:-1]
    return np.column_stack(
        [spans[is_boundary[:-1], :-1], (max_ends - shifts)[is_boundary[1:]]]
    )


def _sort_order_and_duplicates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and a mask, in that order, of suffixes found in an earlier document."""
    lookback_bytes = (
        suffixes.origin[:, [NEAR, FAR]].astype(np.uint16, order="C").view(np.uint8)
    )
    keys = pack_uint64(np.hstack([suffixes.content, lookback_bytes]))
    order = multikey_quicksort(keys)
    return order, _has_earlier_doc(
        suffixes.origin[order, DOC], run_offsets(keys.take(order, 0))
    )


def _places(sorted_keys: np.ndarray, keys: np.ndarray, side: str) -> np.ndarray:
    """Binary-search strings by their first 8 bytes as integers, comparing in full only on ties."""
    prefixes, targets = (
        arr.astype("S8").view(">u8").astype(np.uint64) for arr in (sorted_keys, keys)
    )
    indices = prefixes.searchsorted(targets)
    ties = np.flatnonzero(np.append(prefixes, np.uint64(0))[indices] == targets)
    indices[ties] = sorted_keys.searchsorted(keys[ties], side)
    return indices


def _spans(
    origin: np.ndarray, before: np.ndarray | int, after: np.ndarray | int
) -> np.ndarray:
    starts = origin[:, START]
    return np.column_stack(
        [origin[:, DOC], origin[:, CHECKSUM], starts - before, starts + after]
    )


def _full_keys(expanded: Suffixes) -> np.ndarray:
    location_bytes = (
        expanded.origin[:, [DOC, START]].astype(">i8", order="C").view(np.uint8)
    )
    return as_strings(np.hstack([expanded.ahead, location_bytes]))


def _has_earlier_doc(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose run contains a smaller document id than their own."""
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )


def _has_multiple_docs(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose run contains more than one document."""
    is_multi_doc = np.logical_or.reduceat(
        doc_ids != first_of_run(doc_ids, offsets), offsets[:-1]
    )
    return np.repeat(is_multi_doc, np.diff(offsets))
