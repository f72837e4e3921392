"""Subword lattice path sampling using forward filtering and backward sampling.

A node is a position in a pre-token, and an edge is a piece that ends there. A path is sampled with
probability proportional to the product of its pieces' weights (Kudo: Subword Regularization, 2018).
The forward pass depends only on the characters, so it runs once per distinct pre-token.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from shelfloom.llm import arrays
from shelfloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from shelfloom.llm.pieces import PreTokenizer

# Sentinel piece ids: no piece ends at this character, or the character uses byte fallback.
NOTHING, RAW_BYTES = -1, -2

# Log-weight penalty for byte fallback, relative to the rarest piece.
_RAW_BYTES_PENALTY = 10.0
_POINT_BITS = 21
# Longer pre-tokens are too rare to benefit from vectorizing across pre-tokens.
_LONGEST_IN_STEP = 1024


@dataclass(frozen=True)
class _Lattice:
    """Edges for a batch of pre-tokens after the forward pass, grouped by end node."""

    first_edges: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    chances: np.ndarray

    def draw(
        self, nodes: np.ndarray, streams: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Sample an incoming edge per node by inverse CDF, using one uniform draw per position."""
        draws = (
            mix64(streams + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11
        ) * 2.0**-53
        edges = self.first_edges[nodes]
        active = np.arange(len(nodes))
        while len(active):
            draws = draws - self.chances[edges[active]]
            unfinished = np.flatnonzero(draws >= 0)
            active = active[unfinished]
            draws = draws[unfinished]
            edges[active] += 1
        return edges


class PathSampler:
    """Samples paths using a trie of reversed pieces, whose nodes list their suffix matches."""

    def __init__(
        self, ids: Mapping[str, int], log_weights: Mapping[str, float]
    ) -> None:
        self._pre_tokenizer = PreTokenizer(list(ids))
        suffixes = sorted(
            {piece[start:] for piece in ids for start in range(len(piece))}
        )
        nodes = {suffix: node_id for node_id, suffix in enumerate(["", *suffixes])}
        self._steps = pd.Index(
            [nodes[s[1:]] << _POINT_BITS | ord(s[0]) for s in suffixes]
        )

        byte_fallback = (RAW_BYTES, 1, min(log_weights.values()) - _RAW_BYTES_PENALTY)
        candidates = []
        for suffix in nodes:
            pieces = [
                suffix[start:] for start in range(len(suffix)) if suffix[start:] in ids
            ]
            matches = [(ids[piece], len(piece), log_weights[piece]) for piece in pieces]
            candidates.append(
                matches if suffix[-1:] in ids else [*matches, byte_fallback]
            )
        self._offsets = sizes_to_offsets([len(edges) for edges in candidates])
        columns = zip(*(edge for edges in candidates for edge in edges))
        self._ids, self._lengths, self._log_weights = map(np.array, columns)

    def sample(
        self, chars: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a path per text and return the piece id (or sentinel) ending at each character.

        Each draw is a hash of the text's seed and the position, so it is independent of other texts.
        """
        bounds = self._pre_tokenizer.cuts(chars, offsets)
        pre_tokens = arrays.to_binary(chars, bounds).dictionary_encode()
        content, byte_offsets = arrays.from_binary(pre_tokens.dictionary)
        distinct_offsets = byte_offsets // chars.itemsize
        lattice = self._filter_forward(content.view(np.uint32), distinct_offsets)

        # Traverse each pre-token backwards, from its last character to its first.
        positions, remaining = bounds[1:] - 1, np.diff(bounds)
        nodes = distinct_offsets[1:][pre_tokens.indices.to_numpy()] - 1
        pre_token_counts = np.diff(np.searchsorted(bounds, offsets))
        streams = np.repeat(
            seeds - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA, pre_token_counts
        )
        piece_ids = np.full(len(chars), NOTHING, np.int32)
        is_long = remaining > _LONGEST_IN_STEP
        for i in np.flatnonzero(is_long):
            # Draws depend only on position, so sample all positions of a long pre-token at once.
            distances = np.arange(remaining[i])
            edges = lattice.draw(
                nodes[i] - distances, streams[i], positions[i] - distances
            )
            visited = _visited_positions(lattice.lengths[edges])
            piece_ids[positions[i] - visited] = lattice.ids[edges[visited]]

        positions, nodes, remaining, streams = (
            arr[~is_long] for arr in (positions, nodes, remaining, streams)
        )
        while len(positions):
            edges = lattice.draw(nodes, streams, positions)
            piece_ids[positions] = lattice.ids[edges]
            steps = lattice.lengths[edges]
            active = np.flatnonzero(remaining > steps)
            steps, streams = steps[active], streams[active]
            positions, nodes, remaining = (
                arr[active] - steps for arr in (positions, nodes, remaining)
            )
        return piece_ids

    def _filter_forward(self, chars: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Sum the weights of all paths to each node, vectorized over nodes of the same depth."""
        depths = concat_ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets))
        nodes = np.argsort(depths, kind="stable")
        states = self._walk_back(chars, depths)[nodes]
        counts = self._offsets[states + 1] - self._offsets[states]
        candidates = concat_ranges(self._offsets[states], counts)
        bounds = sizes_to_offsets(counts)
        lengths = self._lengths[candidates]
        log_weights = self._log_weights[candidates]
        targets = np.repeat(nodes, counts)
        # The last total stays 0 and serves as the start node of every pre-token.
        sources = np.where(lengths < depths[targets], targets - lengths, -1)

        totals = np.zeros(len(chars) + 1)
        n_shallow = np.count_nonzero(depths <= _LONGEST_IN_STEP)
        for low, high in pairwise(run_offsets(depths[nodes[:n_shallow]]).tolist()):
            edges = slice(bounds[low], bounds[high])
            log_weights[edges] += totals[sources[edges]]
            starts = bounds[low:high] - edges.start
            totals[nodes[low:high]] = np.logaddexp.reduceat(log_weights[edges], starts)
        _forward_pass_sequential(
            nodes[n_shallow:], bounds[n_shallow:], sources, log_weights, totals
        )

        probs = np.exp(log_weights - totals[targets])
        # Each node's last edge absorbs any probability mass lost to rounding.
        probs[bounds[1:] - 1] = np.inf
        first_edges = np.empty(len(chars), np.int64)
        first_edges[nodes] = bounds[:-1]
        return _Lattice(first_edges, self._ids[candidates], lengths, probs)

    def _walk_back(self, chars: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the deepest trie node reached by matching backwards from each character."""
        states = np.zeros(len(chars), np.int64)
        active, match_length = np.arange(len(chars)), 0
        while len(active):
            transition_keys = (
                states[active] << _POINT_BITS | chars[active - match_length]
            )
            transition_idx = self._steps.get_indexer(transition_keys)
            active = active[transition_idx >= 0]
            match_length = match_length + 1
            states[active] = transition_idx[transition_idx >= 0] + 1
            active = active[depths[active] > match_length]
        return states


def _forward_pass_sequential(
    nodes: np.ndarray,
    bounds: np.ndarray,
    sources: np.ndarray,
    log_weights: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Continue the forward pass in place, using memoryviews for faster scalar access."""
    source_buf = sources.data
    weight_buf = log_weights.data
    total_buf = totals.data
    for node, (start, end) in zip(nodes.data, pairwise(bounds.data)):
        weight_buf[start] = max_score = weight_buf[start] + total_buf[source_buf[start]]
        sum_exp = 1.0
        for edge in range(start + 1, end):
            weight_buf[edge] = score = weight_buf[edge] + total_buf[source_buf[edge]]
            if score > max_score:
                max_score, sum_exp = score, sum_exp * math.exp(max_score - score) + 1
            else:
                sum_exp += math.exp(score - max_score)
        total_buf[node] = max_score + math.log(sum_exp)


def _visited_positions(steps: np.ndarray) -> np.ndarray:
    """Return the positions visited by starting at 0 and advancing by ``steps[position]``."""
    visited = np.zeros(len(steps), bool)
    step_buf = steps.data
    visited_buf = visited.data
    position = 0
    while position < len(step_buf):
        visited_buf[position] = True
        position += step_buf[position]
    return np.flatnonzero(visited)
