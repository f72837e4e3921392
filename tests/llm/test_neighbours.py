from __future__ import annotations

import math

import numpy as np
import pytest

from shelfloom.llm import queries
from shelfloom.llm.arrays import TopK
from shelfloom.llm.collision_index import (
    CollisionIndex,
    LshConfig,
    bits_above_count_threshold,
)
from shelfloom.llm.neighbours import nearest_neighbours
from tests.llm.corpus import read_table_rows


def create_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, score string"
    return spark.createDataFrame([(*row, "clash") for row in rows], schema).coalesce(3)


def compute_recall(results, rows, query_ids, k):
    """Validate the scores and ranking, then return mean recall@k against the exact neighbours."""
    ids, vectors = (np.array(column) for column in zip(*rows))
    hits = 0
    for query_id in query_ids:
        scores = dict(zip(ids.tolist(), vectors @ vectors[ids == query_id][0]))
        del scores[query_id]
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(scores[row.vec_id], 1e-12) for row in neighbours
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(scores, key=scores.get)[-k:])
        )
    return hits / k / len(query_ids)


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    results = queries.embedding_neighbours(spark, medium_dir).collect()
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert len(results) == 20 * len(query_ids)
    assert compute_recall(results, rows, query_ids, 20) >= 0.9


def test_recall_with_clusters_varying_norms_and_multiple_query_blocks(scattered):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 24))[np.arange(1500) % 12] + rng.normal(
        0, 0.4, (1500, 24)
    )
    rows = list(enumerate((vectors * rng.lognormal(0, 0.5, (1500, 1))).tolist()))
    df = create_embeddings_df(scattered, rows)
    results = nearest_neighbours(
        df.filter("vec_id < 40"), df, 10, block_values=400
    ).collect()
    assert compute_recall(results, rows, range(40), 10) >= 0.9


def test_index_prunes_most_candidates():
    vectors = np.random.default_rng(2).normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, top_k = np.arange(8000), TopK(100, 20)
    num_verified = CollisionIndex(ids, vectors, LshConfig()).search(
        ids[:100], vectors[:100], top_k
    )
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, 1:21]
    assert (
        np.mean([np.isin(*pair) for pair in zip(ground_truth, top_k.candidates)])
        >= 0.95
    )
    assert num_verified < 0.2 * 100 * 8000


@pytest.mark.parametrize("count", [1, 2, 3, 8, 37, 128])
def test_bitset_counting_matches_naive_counting(count):
    bits = np.random.default_rng(count).random((count, 256)) < np.linspace(0, 1, 256)
    bitsets = np.packbits(bits, axis=1).view(np.uint64)
    for threshold in range(2 * count + 2):
        mask = np.unpackbits(
            bits_above_count_threshold(threshold, iter(bitsets)).view(np.uint8)
        )
        assert np.array_equal(mask, bits.sum(axis=0) > threshold)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    df = create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(90, -1, -1)]
    )
    results = nearest_neighbours(df.filter("vec_id = 2"), df, 4).collect()
    assert [row.vec_id for row in sorted(results)] == [0, 1, 3, 4]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [0.0, 1e-30]),
        (3, [0.0, 1e-30]),
    ]
    df = create_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(nearest_neighbours(df, df).collect()) == [
        *[(1, 1, 3, 0.0), (1, 2, 3, 0.0), (1, 3, 2, -3.0)],
        *[(2, 1, 3, 0.0), (2, 2, 3, 0.0), (2, 3, 1, -3.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


def test_empty_tables(spark):
    empty_df = create_embeddings_df(spark, [])
    one_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, one_row_df).collect()
        == nearest_neighbours(one_row_df, empty_df).collect()
        == []
    )
