"""Benchmark decontamination by size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so equal-length signatures
of the two would almost never collide. The search is therefore asymmetric. Items are partitioned by
shingle count, and each is sketched by its smallest shingle hashes (bottom-k MinHash), with k set by
the partition's upper size bound. A document's sketch for a partition contains all its hashes up to
the maximum hash in that partition's index, so it grows with the document.

Because k exceeds the number of missing shingles allowed, every contained item collides and there
are no false negatives. Candidates are then verified against the actual words of their shingles.

The index is broadcast in blocks of bounded size, and the corpus is scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from shelfloom.llm.tasks import (
    bounded_blocks,
    decoded,
    scoped_broadcast,
    unique_column_name,
    utf8,
    with_computed_columns,
)
from shelfloom.llm.words import Words
from shelfloom.workspace import materialize, materialize_parts, release

# Hashes added to the minimum sketch that guarantees a collision, to reduce false positives.
_EXTRA_HASHES = 2
_MATCH_FIELDS = ["item_id", "item_shingles", "shared_shingles"]


@dataclass(frozen=True)
class ContainmentConfig:
    """Configuration for matching benchmark items against documents.

    Attributes:
        shingle_words: Number of words per shingle. Case, punctuation and whitespace are ignored.
        threshold: Minimum fraction of an item's distinct shingles that a document must contain.
        block_bytes: Bytes of item text per index block. Each additional block costs one more scan.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be in (0, 1]"
            )

    def may_lack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of missing shingles allowed in a match, for each item size."""
        return sizes - np.ceil(self.threshold * sizes - 1e-9).astype(np.int64)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row for each benchmark item found in each document.

    ``items`` has an integer ``item_id`` and a ``text``. The result has the document's id,
    ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio ``containment``.

    A document or item whose text is null, empty or shorter than a shingle has no shingles and
    matches nothing. Long texts are not truncated. Items are deduplicated, duplicate documents are
    each reported, and null ids are preserved. Other columns are ignored, and an empty input
    returns no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def iter_block_matches() -> Iterator[DataFrame]:
        for index in _build_indexes(items, config):
            with scoped_broadcast(docs.sparkSession, index) as index_bc:
                annotated = _with_matches(texts, index_bc, "text", "matches")
                yield annotated.select("id", F.inline("matches"))

    return (
        materialize_parts(iter_block_matches())
        .withColumnRenamed("id", id_col)
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_items` matches and return the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    index_bc = None
    materialized = []
    for index in _build_indexes(items, config):
        if index_bc is not None:
            # Materialize the previous block's output so that its index and input can be released.
            docs = materialize(docs)
            index_bc.destroy()
            release(*materialized)
            materialized = [docs]
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        annotated = _with_matches(docs, index_bc, text_col, matches_col)
        docs = annotated.filter(F.size(matches_col) == 0).drop(matches_col)
    return docs


def _build_indexes(items: DataFrame, config: ContainmentConfig) -> Iterator[ItemIndex]:
    distinct = items.select(
        F.col("item_id").cast("bigint"), utf8("text").alias("text")
    ).distinct()
    for block in bounded_blocks(distinct, F.length("text"), config.block_bytes):
        yield ItemIndex(
            block["item_id"].combine_chunks(), decoded(block["text"]), config
        )


def _with_matches(
    docs: DataFrame, index_bc: Broadcast[ItemIndex], text_col: str, out_col: str
) -> DataFrame:
    schema = f"{out_col} array<struct<{', '.join(f'{field}: bigint' for field in _MATCH_FIELDS)}>>"
    return with_computed_columns(
        docs,
        lambda texts: [index_bc.value.matches(Words(decoded(texts)))],
        schema,
        utf8(text_col),
    )


@dataclass(frozen=True)
class _SizePartition:
    """Sorted sketch hashes of similarly sized items, with the item index for each hash."""

    hashes: np.ndarray
    items: np.ndarray

    def collisions(
        self, hashes: np.ndarray, docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (document, item) pair for each distinct hash that their sketches share."""
        sketch_idx = np.flatnonzero(hashes <= self.hashes[-1])
        hashes = hashes[sketch_idx]
        docs = docs[sketch_idx]
        in_index = self.hashes[np.searchsorted(self.hashes, hashes)] == hashes
        docs, hashes = _distinct_pairs(docs[in_index], hashes[in_index])
        starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, side="right") - starts
        return np.repeat(docs, counts), self.items[concat_ranges(starts, counts)]


class ItemIndex:
    """MinHash sketches of a block of items, partitioned into power-of-two size buckets."""

    def __init__(
        self, ids: pa.Array, texts: list[str], config: ContainmentConfig
    ) -> None:
        words = Words(texts)
        self.ids, self.search = ids, config
        self.wordings = [" ".join(words.spelled(item)) for item in range(len(texts))]

        hashes, offsets = words.shingle_hashes(config.shingle_words)
        items, hashes = _distinct_pairs(parent_indices(offsets), hashes)
        sizes = np.bincount(items, minlength=len(texts))
        upper_bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        sketch_sizes = np.minimum(
            config.may_lack(upper_bounds) + 1 + _EXTRA_HASHES, sizes
        )
        self.least_collisions = sketch_sizes - config.may_lack(sizes)

        sketch_idx = concat_ranges(sizes_to_offsets(sizes)[:-1], sketch_sizes)
        sketch_idx = sketch_idx[np.argsort(hashes[sketch_idx])]
        buckets = upper_bounds[items[sketch_idx]]
        bucket_indices = (
            sketch_idx[buckets == bucket] for bucket in np.unique(buckets)
        )
        self.partitions = [
            _SizePartition(hashes[idx], items[idx]) for idx in bucket_indices
        ]

    def candidates(self, words: Words) -> list[tuple[int, int]]:
        """Return the (document, item) pairs with enough sketch collisions, sorted by document."""
        hashes, offsets = words.shingle_hashes(self.search.shingle_words)
        doc_idx, pairs = parent_indices(offsets), []
        for partition in self.partitions:
            docs, items = partition.collisions(hashes, doc_idx)
            pair_keys, collisions = np.unique(
                docs * len(self.ids) + items, return_counts=True
            )
            docs, items = np.divmod(pair_keys, len(self.ids))
            is_candidate = collisions >= self.least_collisions[items]
            pairs += zip(docs[is_candidate].tolist(), items[is_candidate].tolist())
        return sorted(pairs)

    def matches(self, words: Words) -> pa.ListArray:
        """Return each document's candidates that pass the exact containment check."""
        shingle_size = self.search.shingle_words
        overlaps = []
        for doc, pairs in groupby(self.candidates(words), itemgetter(0)):
            doc_shingles = _shingles(words.spelled(doc), shingle_size)
            for _, item in pairs:
                item_shingles = _shingles(self.wordings[item].split(" "), shingle_size)
                overlaps.append(
                    (doc, item, len(item_shingles), len(item_shingles & doc_shingles))
                )
        docs, items, sizes, shared = np.array(overlaps, np.int64).reshape(-1, 4).T
        contained = sizes - shared <= self.search.may_lack(sizes)
        fields = [self.ids.take(items[contained]), sizes[contained], shared[contained]]
        offsets = np.searchsorted(docs[contained], np.arange(len(words.offsets)))
        return to_lists(pa.StructArray.from_arrays(fields, _MATCH_FIELDS), offsets)


def _distinct_pairs(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, hash) pairs and sort them by text index, then by hash."""
    order = np.lexsort((hashes, text_idx))
    unique_idx = order[run_offsets(text_idx[order], hashes[order])[:-1]]
    return text_idx[unique_idx], hashes[unique_idx]


def _shingles(words: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(shingle_size))))
