from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfloom.llm import queries
from shelfloom.llm.sharding import POINT_BITS, HashRing, assign_shards, write_shards
from tests.llm.corpus import create_documents_df, read_table_rows


def reference_shard_assignment(points, ring):
    """Assign keys by probing the ring clockwise in lockstep until each finds spare capacity."""
    nodes = ring.nodes()
    capacity = ring.capacities(len(points))
    start_indices = {
        key: bisect_left(nodes, (point,)) % len(nodes) for key, point in points.items()
    }

    def get_priority(key):
        return (
            nodes[start_indices[key]][1:],
            (points[key] - nodes[-1][0] - 1) % 2**POINT_BITS,
        )

    assignments = {}
    for step in range(len(nodes)):
        for key in sorted(points.keys() - assignments.keys(), key=get_priority):
            shard = nodes[(start_indices[key] + step) % len(nodes)][2]
            if capacity[shard]:
                assignments[key], capacity[shard] = shard, capacity[shard] - 1
    return assignments


def assert_balanced(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == slots


@pytest.mark.parametrize(
    "ring", [HashRing(1, 1), HashRing(7, 3), HashRing(16), HashRing(5, 2, slack=0.1)]
)
def test_shard_assignment_matches_reference(scattered, ring):
    point = F.shiftrightunsigned(F.xxhash64("id"), 64 - POINT_BITS)
    rows = assign_shards(
        scattered.range(1003).withColumn("point", point), ring, "id"
    ).collect()
    expected = reference_shard_assignment({row.id: row.point for row in rows}, ring)
    assert {row.id: row.shard for row in rows} == expected


def test_adding_a_shard_reassigns_few_keys(spark):
    before, after = (
        dict(
            assign_shards(spark.range(20_000), HashRing(num_shards), "id")
            .select("id", "shard")
            .collect()
        )
        for num_shards in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * 20_000 / 17


def test_shards_are_balanced_with_hot_and_null_keys(scattered, tmp_path):
    rows = [*[(1, "copy")] * 40, *[(None, None)] * 15, (2, ""), (3, "long " * 100_000)]
    assigned = assign_shards(
        create_documents_df(scattered, rows, "shard", "row", "number"), HashRing(4)
    )
    write_shards(assigned, str(tmp_path / "shards"))
    stored = scattered.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced(stored, 4)
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(rows)
    assert {(row.row, row.number) for row in stored} == {("row", "number")}


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), HashRing(3)).collect() == []


def test_sample_documents(spark, medium_dir):
    rows = queries.document_shards(spark, medium_dir).collect()
    assert_balanced(rows, 16)
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
