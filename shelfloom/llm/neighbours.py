"""Approximate maximum inner product search using collision-counting LSH.

Candidate vectors are never shuffled: each task indexes its partition in blocks (see
``collision_index``) and searches it with a broadcast block of queries. A query's results from one
index block set its search radius in the next. Only each task's top k per query are shuffled, then
merged in two stages. The results for each query block are materialized, and its broadcast is
released, before the next block is fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.llm.arrays import TopK, from_lists, concat_ranges
from shelfloom.llm.collision_index import CollisionIndex, LshConfig
from shelfloom.llm.tasks import Batches, bounded_blocks, scoped_broadcast, map_batches
from shelfloom.workspace import materialize_parts, eager_shuffle_cleanup

# Total number of query vector components per broadcast block (32 MB).
QUERY_BLOCK_VALUES = 1 << 22

_INDEX_BATCH_SIZE = 8192
_QUERY_BATCH_SIZE = 2048
_MERGE_GROUPS = 64

_Vectors = tuple[np.ndarray, np.ndarray]


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    hashing: LshConfig = LshConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding self-matches.

    Both inputs have an integer id and a numeric array. The result has ``query_id``, a 1-based
    ``rank``, the neighbour's id, and ``score``, which is exact in double precision. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns them all. Each additional
    ``block_values`` query vector components cost one more scan.

    A row is skipped if its id or vector is null, or the vector is empty, zero, or contains a null
    or non-finite component. Only vectors of equal dimension are compared. Queries are deduplicated
    by id, keeping the greatest vector; candidate rows are not deduplicated.
    Other columns are ignored, and an empty input returns no rows.
    """
    columns = F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")
    vectors, queries = (
        df.select(*columns).toDF("id", "vector").dropna() for df in (vectors, queries)
    )
    queries = queries.groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = bounded_blocks(queries, F.size("vector"), block_values)
    with eager_shuffle_cleanup(vectors.sparkSession):
        neighbours = materialize_parts(
            _search_query_blocks(blocks, vectors, k, hashing)
        )
    return neighbours.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search_query_blocks(
    blocks: Iterator[pa.Table], vectors: DataFrame, k: int, hashing: LshConfig
) -> Iterator[DataFrame]:
    """Yield ranked neighbours per query block. Each result is valid until the next is requested."""
    # Each task emits up to k rows per query, so salt the first merge stage to spread the load.
    salt = F.pmod(F.xxhash64("id"), F.lit(_MERGE_GROUPS))
    for block in blocks:
        batches = block.combine_chunks().to_batches()
        chunks = [
            c
            for batch in batches
            for c in _valid_vector_batches(batch, _QUERY_BATCH_SIZE)
        ]
        with scoped_broadcast(vectors.sparkSession, chunks) as queries_bc:
            search = partial(_search, queries_bc, k, hashing)
            candidates = map_batches(
                vectors, search, "query_id bigint, id bigint, score double"
            )
            partial_top_k = _top_k(candidates.withColumn("salt", salt), k, "salt").drop(
                "salt"
            )
            yield _top_k(partial_top_k.repartition("query_id"), k)


def _top_k(candidates: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("query_id", *partition_cols).orderBy(
        F.desc("score"), "id"
    )
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search(
    lots: Broadcast[list[_Vectors]], k: int, hashing: LshConfig, batches: Batches
) -> Batches:
    searches = [(ids, queries, TopK(len(ids), k)) for ids, queries in lots.value]
    for batch in batches:
        for vector_ids, vectors in _valid_vector_batches(batch, _INDEX_BATCH_SIZE):
            index = CollisionIndex(vector_ids, vectors, hashing)
            for ids, queries, top_k in searches:
                if queries.shape[1] == vectors.shape[1]:
                    index.search(ids, queries, top_k)
    for ids, _, top_k in searches:
        filled = np.nonzero(top_k.scores > -np.inf)
        columns = [ids[filled[0]], top_k.candidates[filled], top_k.scores[filled]]
        yield pa.record_batch(columns, ["query_id", "id", "score"])


def _valid_vector_batches(batch: pa.RecordBatch, max_rows: int) -> Iterator[_Vectors]:
    """Yield ids and finite, non-zero vectors in same-dimension batches of at most ``max_rows``."""
    values, offsets = from_lists(batch["vector"])
    dimensions = np.diff(offsets)
    for dimension in np.unique(dimensions[dimensions > 0]):
        rows = np.flatnonzero(dimensions == dimension)
        for idx in np.array_split(rows, -(-len(rows) // max_rows)):
            vectors = values[concat_ranges(offsets[idx], dimensions[idx])].reshape(
                -1, dimension
            )
            is_valid = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            if is_valid.any():
                yield batch["id"].to_numpy()[idx[is_valid]], vectors[is_valid]
