"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring. A key is assigned to the next node clockwise whose
shard has spare capacity. All keys on the arc between two nodes share a probe sequence, so planning
needs only one count per arc, regardless of the number of rows. Rows are numbered in ring order by
a range-partitioned sort, and the row number determines the shard and slot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfloom.operators.ordering import with_row_number

# Bit width of ring positions, chosen so that doubles represent them exactly.
POINT_BITS = 52


class RingSegment(NamedTuple):
    """A range of consecutive rows on the ring that are assigned to the same shard."""

    first_row: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring with a bounded load per shard.

    Attributes:
        shards: The number of shards. Adding a shard does not move existing nodes.
        virtual_nodes: The number of virtual nodes per shard. With more, fewer keys overflow.
        slack: The fraction by which a shard may exceed the mean load. With 0, loads differ by at
            most one row; with higher values, fewer keys move when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard and a virtual node, and slack from 0 up"
            )

    def nodes(self) -> list[tuple[int, int, int]]:
        """Return (position, index within shard, shard) for each virtual node, in ring order."""
        return sorted(
            (
                xxh64_intdigest(f"{shard}:{node_index}".encode()) >> 64 - POINT_BITS,
                node_index,
                shard,
            )
            for shard in range(self.shards)
            for node_index in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def plan(self, arc_sizes: Sequence[int]) -> list[RingSegment]:
        """Return shard assignments in ring order, given the row count of the arc before each node.

        All rows try their primary node first, so overflow from other arcs cannot displace them.
        """
        nodes = self.nodes()
        capacities = self.capacities(sum(arc_sizes))
        pending, first_row = {}, 0
        for arc, size in enumerate(arc_sizes):
            pending[arc], first_row = (
                range(first_row, first_row + size),
                first_row + size,
            )
        arcs = sorted(pending, key=lambda arc: nodes[arc][1:])

        loads = [0] * self.shards
        segments = []
        probe_offset = 0
        while arcs := [arc for arc in arcs if pending[arc]]:
            for arc in arcs:
                shard = nodes[(arc + probe_offset) % len(nodes)][2]
                if n_assigned := min(
                    len(pending[arc]), capacities[shard] - loads[shard]
                ):
                    segments.append(
                        RingSegment(pending[arc].start, shard, loads[shard])
                    )
                    pending[arc], loads[shard] = (
                        pending[arc][n_assigned:],
                        loads[shard] + n_assigned,
                    )
            probe_offset += 1
        return sorted(segments)


def assign_shards(df: DataFrame, ring: HashRing, key_col: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the zero-based row index within the shard.

    Assignment depends only on the keys, not on text, partitioning or retries, so duplicate texts
    are distributed like any other rows. Null is a valid key. Rows with the same key are adjacent on
    the ring and get their slots in arbitrary order. Empty input returns an empty result.
    """
    node_positions = [position for position, _, _ in ring.nodes()]
    # Rotate the ring so that its last node is at the maximum position and no arc wraps around.
    rotation = 2**POINT_BITS - 1 - node_positions[-1]
    key_position = F.shiftrightunsigned(F.xxhash64(key_col), 64 - POINT_BITS)
    hashed = df.select(
        F.struct("*").alias("row"),
        F.pmod(key_position + rotation, F.lit(2**POINT_BITS)).alias("point"),
    )
    # The secondary sort key lets range partitioning split a hot key across partitions.
    numbered = with_row_number(
        hashed, ["point", F.xxhash64(F.col("row").cast("string"))], "number"
    )

    arcs = _with_interval(
        numbered,
        "point",
        [position + rotation + 1 for position in node_positions[:-1]],
        "arc",
    )
    arc_sizes = dict(arcs.groupBy("arc").count().collect())
    segments = ring.plan([arc_sizes.get(arc, 0) for arc in range(len(node_positions))])

    # Small enough to broadcast: at most one segment per node plus one per shard.
    segments_df = df.sparkSession.createDataFrame(
        [(segment_id, *segment) for segment_id, segment in enumerate(segments)],
        "stretch int, first_row bigint, shard int, first_slot bigint",
    )
    starts = [segment.first_row + 1 for segment in segments[1:]]
    slot = F.col("first_slot") + F.col("number") - 1 - F.col("first_row")
    return (
        _with_interval(numbered, "number", starts, "stretch")
        .join(F.broadcast(segments_df), "stretch")
        .withColumn(
            "row",
            F.col("row").withField("shard", F.col("shard")).withField("slot", slot),
        )
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_interval(
    df: DataFrame, input_col: str, starts: Sequence[int], output_col: str
) -> DataFrame:
    """Add each value's interval index, found by binary search over the ascending ``starts``."""
    splits = [-math.inf, *starts, 2 ** (POINT_BITS + 1), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, F.col(output_col).cast("int"))
