"""A compact suffix representation that keeps shuffles small.

A *window* is the first bytes of a suffix: the string checked for duplicates. Its *anchor* is the
position of its minimizer, the k-gram with the smallest hash, which becomes the *prefix* of the
anchored suffix (``Suffixes.leads``). Identical windows have the same anchor, and adjacent windows
usually share one. The suffix at an anchor, plus the few bytes before it, can therefore represent
all of those windows without missing a match (Grabowski and Raniszewski: Sampled suffix array with
minimizers, 2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from shelfloom.llm.arrays import concat_ranges, run_offsets, mix64
from shelfloom.llm.multikey import pack_uint64

# Column indices of ``Suffixes.origin``. A suffix represents the windows that start NEAR to FAR
# bytes before its START. CHECKSUM distinguishes different texts that share an id,
# and ALONE flags a window that has been expanded into its own row.
DOC, CHECKSUM, START, NEAR, FAR, ALONE = range(6)
_ORIGIN_BYTES = 6 * 8

_POSITION_BITS = 20
_WINDOW_BATCH_SIZE = 1 << 16


def prefix_length(window: int) -> int:
    """Return the prefix (minimizer) length for a window size.

    Longer prefixes are more selective, while shorter ones let more windows share an anchor.
    """
    return min(max(window // 3, 1), 16)


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to fixed-width strings that NumPy can compare and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes, one per row. Bytes not covered by any of a row's windows are zero.

    Attributes:
        window: Window size in bytes.
        content: The bytes from the anchor on (``ahead``), then those before it (``behind``).
        origin: The source location of each suffix and the range of windows it represents.
    """

    window: int
    content: np.ndarray
    origin: np.ndarray

    def __len__(self) -> int:
        return len(self.origin)

    @property
    def ahead(self) -> np.ndarray:
        return self.content[:, : self.window]

    @property
    def behind(self) -> np.ndarray:
        return self.content[:, self.window :]

    @property
    def leads(self) -> np.ndarray:
        return as_strings(self.content[:, : prefix_length(self.window)])

    @property
    def lead_hashes(self) -> np.ndarray:
        words = pack_uint64(self.content[:, : prefix_length(self.window)])
        return mix64(mix64(words[:, 0]) + words[:, -1])

    def take(self, indices: np.ndarray) -> Suffixes:
        return Suffixes(
            self.window, self.content.take(indices, 0), self.origin.take(indices, 0)
        )

    def share(self, shard_id: int, num_shards: int) -> Suffixes:
        """Return one shard, hash-partitioned by prefix so that identical windows stay together."""
        if num_shards == 1:
            return self
        return self.take(np.flatnonzero(self.lead_hashes % num_shards == shard_id))

    def unbundled(self) -> Suffixes:
        """Expand to one suffix per window, each starting at its window's first byte."""
        counts = self.origin[:, FAR] - self.origin[:, NEAR] + 1
        rows = np.repeat(np.arange(len(self)), counts)
        lookbacks = concat_ranges(self.origin[:, NEAR], counts)
        windows = sliding_window_view(
            np.hstack([self.behind, self.ahead]), self.window, axis=1
        )
        content = np.zeros((len(rows), self.content.shape[1]), np.uint8)
        content[:, : self.window] = windows[rows, self.behind.shape[1] - lookbacks]
        origin = self.origin[rows]
        origin[:, START] -= lookbacks
        origin[:, [NEAR, FAR, ALONE]] = 0, 0, 1
        return Suffixes(self.window, content, origin)

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize and compress the unpadded content and the origin's non-zero byte planes."""
        unpadded = np.hstack([self.behind, self.ahead])[
            _coverage_mask(self.window, self.origin)
        ]
        is_used = (
            np.array([np.bitwise_or.reduce(col) for col in self.origin.T]).view(
                np.uint8
            )
            > 0
        )
        # Always include one plane, since its length encodes the row count.
        is_used[0] = True
        planes = is_used.tobytes() + self.origin.view(np.uint8).T[is_used].tobytes()
        return zstandard.compress(unpadded.data, 3), zstandard.compress(planes, 1)

    @staticmethod
    def unpack(window: int, content: bytes, origin: bytes) -> Suffixes:
        packed = np.frombuffer(zstandard.decompress(origin), np.uint8)
        plane_indices = np.flatnonzero(packed[:_ORIGIN_BYTES])
        planes = packed[_ORIGIN_BYTES:].reshape(len(plane_indices), -1)
        origin = np.zeros((planes.shape[1], _ORIGIN_BYTES // 8), np.int64)
        origin.view(np.uint8).T[plane_indices] = planes
        coverage = _coverage_mask(window, origin)
        padded = np.zeros(coverage.shape, np.uint8)
        padded[coverage] = np.frombuffer(zstandard.decompress(content), np.uint8)
        return Suffixes(window, np.roll(padded, window, axis=1), origin)

    @staticmethod
    def joined(parts: Iterable[Suffixes]) -> Suffixes:
        windows, contents, origins = zip(
            *((p.window, p.content, p.origin) for p in parts)
        )
        return Suffixes(windows[0], np.concatenate(contents), np.concatenate(origins))


def anchored_suffixes(
    content: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray, window: int
) -> Iterator[Suffixes]:
    """Yield bounded batches of anchored suffixes that cover every window of the texts.

    The texts are given as flat bytes with offsets, and ``doc_keys`` holds their ids and checksums.
    """
    max_lookback = window - prefix_length(window)
    for batch_start in range(0, len(content), _WINDOW_BATCH_SIZE):
        lower = np.maximum(offsets[:-1], batch_start)
        upper = np.minimum(offsets[1:] - window + 1, batch_start + _WINDOW_BATCH_SIZE)
        starts = concat_ranges(lower - batch_start, np.maximum(upper - lower, 0))
        if len(starts) == 0:
            continue
        chunk = content[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
        anchors = _find_anchors(chunk, window)[starts]
        runs = run_offsets(anchors)
        anchors = anchors[runs[:-1]]
        near = anchors - starts[runs[1:] - 1]
        far = anchors - starts[runs[:-1]]

        doc_indices = np.searchsorted(offsets, batch_start + anchors, side="right") - 1
        positions = batch_start + anchors - offsets[doc_indices]
        origin = np.column_stack(
            [doc_keys[doc_indices], positions, near, far, np.zeros_like(far)]
        )
        context = sliding_window_view(
            np.pad(chunk, (max_lookback, window)), max_lookback + window
        )[anchors]
        yield Suffixes(
            window,
            np.roll(context * _coverage_mask(window, origin), window, axis=1),
            origin,
        )


def _coverage_mask(window: int, origin: np.ndarray) -> np.ndarray:
    """Return a mask, in text order, of the bytes around each anchor that its windows cover."""
    max_lookback = window - prefix_length(window)
    positions = np.arange(-max_lookback, window)
    lookbacks = np.arange(max_lookback + 1)[:, None]
    start_mask = positions >= -lookbacks
    end_mask = positions < window - lookbacks
    return start_mask.take(origin[:, FAR], 0) & end_mask.take(origin[:, NEAR], 0)


def _find_anchors(chunk: np.ndarray, window: int) -> np.ndarray:
    """Return the minimizer position of each sliding window, taking the leftmost on ties."""
    prefix_len = prefix_length(window)
    num_prefixes = len(chunk) - prefix_len + 1
    words = np.ndarray(len(chunk), "<u8", np.pad(chunk, (0, 8)), strides=1)
    words = words & np.uint64(256 ** min(prefix_len, 8) - 1)
    hashes = mix64(
        mix64(words[:num_prefixes]) + words[max(prefix_len - 8, 0) :][:num_prefixes]
    )
    minima = hashes << _POSITION_BITS | np.arange(num_prefixes, dtype=np.uint64)
    num_covered = 1
    num_candidates = window - prefix_len + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        num_covered = num_covered + step
    return minima.view(np.int64) & (2**_POSITION_BITS - 1)
