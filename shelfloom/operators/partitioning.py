"""Repartitioning with a partition count that scales with input size.

Spark partially aggregates each input split before shuffling. When most keys are unique, that saves
nothing and keeps the whole split in memory. Repartitioning first bounds the data per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count
from shelfloom.operators.joins import global_aggregate

# Compressed input size, equivalent to roughly 300,000 wholesale lines in Parquet.
BYTES_PER_TASK = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**18

# A key is hot above this fraction of a task's rows, which is four times the average bucket size.
HOT_KEY_TASK_FRACTION = 1 / 8
_BUCKETS_PER_TASK = 32


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``, targeting one partition per ``BYTES_PER_TASK`` of source data.

    Aggregates and windows over these keys then need no further shuffle. All rows of a key go to
    one partition, so the keys should have high cardinality. If the input size is unknown, the
    session's shuffle partition count is used.
    """
    source_bytes = _estimate_source_bytes(rows)
    if source_bytes is None:
        return rows.repartition(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(num_cores, source_bytes // _MIN_BYTES_PER_TASK + 1)
    return rows.repartition(
        max(math.ceil(source_bytes / BYTES_PER_TASK), min_partitions), *keys
    )


def hot_key_condition(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate matching all keys too frequent for :func:`repartition_by_keys`.

    Returns None if there are no such keys. Rows are counted per hash bucket rather than per key
    to keep the shuffle small, and only the IDs of hot buckets are collected. The predicate
    therefore also matches other keys in those buckets.
    """
    source_bytes = _estimate_source_bytes(rows)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = (
        shuffle_partitions
        if source_bytes is None
        else source_bytes // BYTES_PER_TASK + 1
    )
    bucket = F.pmod(F.xxhash64(key), F.lit(num_tasks * _BUCKETS_PER_TASK))
    bucket_counts = rows.groupBy(bucket.alias("bucket")).agg(row_count("rows"))
    hot_threshold = (
        global_aggregate(bucket_counts, F.sum("rows"))
        / num_tasks
        * HOT_KEY_TASK_FRACTION
    )
    hot_buckets = [
        row.bucket
        for row in bucket_counts.filter(F.col("rows") > hot_threshold).collect()
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _estimate_source_bytes(rows: DataFrame) -> int | None:
    default_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return total_bytes if total_bytes < default_bytes else None
