"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Fingerprint each text and deduplicate the fingerprints.
2. Split the bits into ``radius + 2`` blocks, so fingerprints within the Hamming radius match on at
   least two blocks. Each block pair and its value form a blocking key, called a *cell*. Only
   fingerprints in the same cell are compared.
3. Split each cell into a few shards of bounded size and build a BK-tree per shard. Oversized cells,
   such as large groups of near duplicates, are first subdivided by their varying bits.
4. Broadcast the trees and probe them with the fingerprints from shards of the same cell. Fall back
   to a shuffle join if the trees exceed the session's broadcast threshold.
5. Emit a spanning forest of the edges found in each task, then compute connected components.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfloom.llm.arrays import from_lists, parent_indices, to_lists
from shelfloom.llm.bk_trees import build_trees, search_trees
from shelfloom.llm.components import component_roots, union_sets
from shelfloom.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    unique_column_name,
    utf8,
    with_computed_columns,
)
from shelfloom.operators.joins import join_lookup_salted, fits_broadcast
from shelfloom.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 3
MAX_RADIUS = 14
SHARD_SIZE = 2048
# Maximum number of trees that a fingerprint probes in one cell.
MAX_SHARDS = 16

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Repeated shingles count
    each time. Text shorter than a shingle is treated as one shingle, and text with no words gives 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints are connected if their Hamming distance is at most ``radius``; no match is missed.
    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Each row is grouped by its own text, so duplicate rows get the same result. Null ids are ignored
    when choosing ``component_id``, which is null only if all ids in the component are null. Other
    columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"Shingles need a word at least, and the radius is at most {MAX_RADIUS}"
        )

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(fingerprint, texts.to_pylist(), repeat(shingle_words)), pa.int64()
            )
        ]

    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    hashed = with_computed_columns(
        texts, compute_fingerprints, "fingerprint bigint", F.col("text")
    )
    hashed = materialize(hashed.drop("text"))

    edges = spanning_links(hashed.select("fingerprint").distinct(), radius, shard_size)
    roots = component_roots(edges).toDF("fingerprint", "root")
    with_roots = join_lookup_salted(hashed, roots, "fingerprint", "id")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    component_ids = materialize(groups.filter("size > 1").drop("size"))
    return join_lookup_salted(with_roots, component_ids, "root", "id").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`near_duplicate_groups` group.

    Ties on id are broken by text in ascending order. Rows with a null id are excluded from
    deduplication and always kept.
    """
    docs_with_id = docs.filter(F.col(id_col).isNotNull())
    doc_id = F.col(id_col)
    groups = near_duplicate_groups(
        docs_with_id, shingle_words, radius, id_col, text_col
    )
    canonical_ids = groups.filter(doc_id == F.col("component_id")).select(id_col)
    row_number_col = unique_column_name(docs, "place")
    return (
        docs_with_id.join(canonical_ids, id_col, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(id_col).orderBy(text_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .to(docs.schema)
        .unionByName(docs.filter(doc_id.isNull()))
    )


def spanning_links(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) that span each near-duplicate component."""
    trees = materialize(_build_shard_trees(fingerprints, radius, shard_size))
    # Compare each pair of shards once: the lower shard's members probe the higher shard's tree.
    probes = trees.select(
        "cell",
        F.explode(F.sequence("shard", F.col("shards") - 1)).alias("shard"),
        F.col("members").alias("probes"),
    ).repartition("cell", "shard")
    tree_lookup = F.broadcast(trees) if fits_broadcast(trees) else trees
    searches = probes.join(tree_lookup, ["cell", "shard"]).select(
        "probes", "members", "parents"
    )
    edges = map_batches(
        searches, lambda batches: _search(batches, radius), "node bigint, parent bigint"
    )
    # A retried task may emit a different forest, so materialize to expose only complete forests.
    return materialize(edges)


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per shard with its ``members`` and their BK-tree as a ``parents`` array."""
    members = (
        _assign_cells(fingerprints, radius, shard_size)
        .withColumn("shard", F.pmod(F.xxhash64("fingerprint", "cell"), "shards"))
        .groupBy("cell", "shard", "shards")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter("size(members) > 1 OR shards > 1")
    )
    return with_computed_columns(
        members, _build_tree_batch, "parents array<bigint>", F.col("members")
    )


def _assign_cells(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return one row per fingerprint and ``cell``, with the cell's shard count in ``shards``.

    Fingerprints within the radius share a cell. The varying bits of an oversized cell are split
    into ``radius + 1`` blocks, so such pairs match on at least one block and still share a subcell.
    """
    assignments = _split_cells(
        fingerprints.withColumn("cell", F.lit(0)),
        _array_literal(_block_pair_masks(radius)),
    )
    n_shards = F.ceil(F.count("*") / shard_size).alias("shards")
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    is_oversized = (F.col("shards") > MAX_SHARDS) & (F.bit_count("varying") > radius)
    block_masks = F.when(is_oversized, _split_mask(F.col("varying"), radius + 1)).alias(
        "blocks"
    )
    levels = []
    while True:
        large_cells = (
            assignments.groupBy("cell").agg(n_shards, varying_bits).filter("shards > 1")
        )
        large_cells = materialize(large_cells.select("cell", "shards", block_masks))
        with_counts = join_lookup_salted(
            assignments, large_cells, "cell", "fingerprint"
        ).fillna({"shards": 1})
        levels.append(with_counts.filter("blocks IS NULL").drop("blocks"))
        if large_cells.filter("blocks IS NOT NULL").isEmpty():
            return reduce(DataFrame.unionByName, levels)
        assignments = _split_cells(
            materialize(with_counts.filter("blocks IS NOT NULL")), F.col("blocks")
        )


def _split_cells(assignments: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one subcell per mask, keyed by its cell and masked bits."""
    masked = assignments.select("fingerprint", "cell", F.explode(masks).alias("mask"))
    # Hash collisions are harmless: the colliding cells are just searched together.
    cell = F.xxhash64("cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return masked.select("fingerprint", cell.alias("cell"))


def _split_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    bits = F.filter(
        _array_literal(_BITS.view(np.int64).tolist()),
        lambda bit: mask.bitwiseAND(bit) != 0,
    )

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % n_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_block_mask)


def _array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _block_pair_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of blocks."""
    block_masks = [block.sum() for block in np.array_split(_BITS, radius + 2)]
    return [
        int((left | right).view(np.int64))
        for left, right in combinations(block_masks, 2)
    ]


def _build_tree_batch(members: pa.ListArray) -> list[pa.Array]:
    fingerprints, offsets = from_lists(members)
    return [to_lists(build_trees(fingerprints, offsets), offsets)]


def _search(batches: Batches, radius: int) -> Batches:
    for batch in slice_batches(batches, _PROBE_BATCH_SIZE):
        (probes, probe_offsets), (members, offsets), (parents, _) = map(
            from_lists, batch.columns
        )
        fingerprints, node_ids = np.unique(
            np.concatenate([probes, members]), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        matches = search_trees(
            members, offsets, parents, probes, parent_indices(probe_offsets), radius
        )
        for probe_indices, member_indices in matches:
            union_sets(
                roots, node_ids[probe_indices], node_ids[len(probes) + member_indices]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"node": fingerprints[non_roots], "parent": fingerprints[roots[non_roots]]}
        )
