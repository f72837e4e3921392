"""Deterministic train/test splits and partitioning for model training.

Rows are sampled by a seeded hash of their keys rather than a random number generator, so results
do not depend on input layout, cluster size or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, flag
from shelfloom.operators.joins import join_lookup
from shelfloom.operators.ordering import with_row_number
from shelfloom.workspace import materialize

SEED = 42
TEST_FRACTION = 0.2

_ROWS_PER_PARTITION = 250_000
_EXTRA_PARTITIONS = 4


def draw(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of the row's keys."""
    return F.xxhash64(F.lit(seed), *keys)


def is_held_out(
    keys: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return 1 for about ``fraction`` of rows, overall and in any subgroup, without a shuffle."""
    return flag(draw(keys, seed) < int(fraction * (2**64 - 1)) - 2**63)


def split_stratified(
    rows: DataFrame,
    keys: Sequence[str],
    stratum: str,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, flagging exactly ``fraction`` of each stratum, rounded to whole rows."""
    numbered = with_row_number(rows, [stratum, draw(keys, seed), *keys], "_place")
    test_size = F.bround(F.count("_place") * F.lit(Decimal(str(fraction))))
    cutoffs = materialize(
        numbered.groupBy(stratum).agg((F.min("_place") + test_size).alias("_limit"))
    )
    return join_lookup(numbered, cutoffs, [stratum]).select(
        *rows.columns, flag(F.col("_place") < F.col("_limit")).alias("is_test")
    )


@contextmanager
def cache_for_training(
    rows: DataFrame,
    keys: Sequence[str],
    size: int,
    columns: Sequence[ColumnOrName] = ("*",),
) -> Iterator[DataFrame]:
    """Cache an input of up to ``size`` rows, with partitioning determined only by ``size`` and ``keys``.

    Spark ML samples per partition, so a seeded fit is reproducible only with fixed partitioning and
    row order. Lost partitions are recomputed identically. The cache holds ``columns``, evaluated
    after the shuffle, and is stored on disk to leave memory for the copies that estimators make.
    """
    num_partitions = size // _ROWS_PER_PARTITION + _EXTRA_PARTITIONS
    partitioned = rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    cached = partitioned.select(*columns).persist(StorageLevel.DISK_ONLY)
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
