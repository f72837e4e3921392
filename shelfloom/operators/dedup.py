"""Deduplication by key.

These operators use aggregates rather than window functions. With map-side partial aggregation,
each task shuffles only one row per key, regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key. Tied rows must be identical."""
    return _choose(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key. Tied rows must be identical."""
    return _choose(rows, keys, order, F.max_by)


def _choose(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately, rather than as one struct, to allow column pruning.
    agg_exprs = [
        agg_fn(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)
