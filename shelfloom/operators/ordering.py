"""Row numbers and running totals that scale to tables and groups of any size.

A standard window processes an entire group in one task. These operators instead range-partition
the rows into similarly sized partitions, splitting hot groups as needed. Each partition is
processed independently, with one offset row carrying over the state of earlier partitions. The
partitions are materialized first, so their boundaries are stable across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, fill_null, row_count
from shelfloom.workspace import materialize

MAX_WINDOW_ROWS = 1_000_000

_PARTITION_ID = "_slice"
_SEQUENCE_ID = "_serial"


def top_n(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based rank in ``rank_col``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order."""
    return with_row_number_and_count(df, order, output_col)[0]


def with_row_number_and_count(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add row numbers as in :func:`with_row_number`, and also return the total row count."""
    partitioned_df = _materialize_sorted_partitions(df, order)
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        partitioned_df.groupBy(_PARTITION_ID)
        .agg(F.min(_SEQUENCE_ID), row_count("size"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][_PARTITION_ID] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, min_sequence_id, num_rows in partition_stats:
        offsets[partition_id] = total_rows + 1 - min_sequence_id
        total_rows += num_rows
    row_number = F.col(_SEQUENCE_ID) + F.get(F.lit(offsets), F.col(_PARTITION_ID))
    return (
        partitioned_df.withColumn(output_col, row_number).drop(
            _PARTITION_ID, _SEQUENCE_ID
        ),
        total_rows,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    lags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lag columns per group of ``keys``. ``order`` must have no ties.

    ``totals`` maps new columns to the non-null values they sum, up to and including the current row.
    ``lags`` maps new columns to the source columns they read from the previous row.
    """
    lags = lags or {}
    partitioned_df = _materialize_sorted_partitions(df, [*keys, *order])
    offsets_df = _compute_partition_offsets(partitioned_df, keys, totals, lags)
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_carried.{key}"))
        for key in (_PARTITION_ID, *keys)
    ]

    window = Window.partitionBy(_PARTITION_ID, *keys).orderBy(_SEQUENCE_ID)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_first_row = F.row_number().over(window) == 1
    new_cols = {
        name: F.sum(value).over(running_window) + fill_null(f"_carried.{name}", 0)
        for name, value in totals.items()
    } | {
        name: F.when(is_first_row, F.col(f"_carried.{name}")).otherwise(
            F.lag(value).over(window)
        )
        for name, value in lags.items()
    }
    # Repartition directly by ID to keep partitions balanced; hash collisions would cause skew.
    return (
        partitioned_df.repartitionById(
            max(len(partitioned_df.inputFiles()), 2), _PARTITION_ID
        )
        .join(F.broadcast(offsets_df), join_condition, "left")
        .withColumns(new_cols)
        .drop("_carried", _PARTITION_ID, _SEQUENCE_ID)
    )


def with_small_group_running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    lags: Mapping[str, str] | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add running totals and lag columns when most groups are small enough for a standard window.

    Groups larger than ``max_window_rows`` fall back to :func:`with_running_totals`.
    """
    window = Window.partitionBy(key).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_cols = {
        name: F.sum(value).over(running_window) for name, value in totals.items()
    }
    new_cols |= {
        name: F.lag(value).over(window) for name, value in (lags or {}).items()
    }

    group_sizes = df.groupBy(F.col(key).alias("_hot")).agg(row_count("_size"))
    hot_keys = group_sizes.filter(F.col("_size") > max_window_rows)
    if hot_keys.isEmpty():
        return df.withColumns(new_cols)
    hot_keys = materialize(hot_keys)
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    hot_totals_df = with_running_totals(
        df.join(hot_keys, is_hot, "semi"), [key], order, totals, lags
    )
    return (
        df.join(hot_keys, is_hot, "anti")
        .withColumns(new_cols)
        .unionByName(hot_totals_df)
    )


def _materialize_sorted_partitions(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Materialize sorted rows with a partition ID and a sequence ID consecutive per partition."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        _PARTITION_ID: F.spark_partition_id(),
        _SEQUENCE_ID: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, ColumnOrName],
    lags: Mapping[str, str],
) -> DataFrame:
    """Compute the totals and lag values that each group carries over from earlier partitions.

    Only the first group in a partition can have started in an earlier one, so the result has at
    most one row per shuffle partition and is safe to broadcast.
    """
    partial_aggs = partitioned_df.groupBy(_PARTITION_ID, *keys).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[F.max_by(value, _SEQUENCE_ID).alias(name) for name, value in lags.items()],
    )
    window = Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        _PARTITION_ID,
        *keys,
        *[F.sum(name).over(preceding_window).alias(name) for name in totals],
        *[F.lag(name).over(window).alias(name) for name in lags],
    )
    return (
        partial_aggs.select(
            offsets.alias("_carried"), F.row_number().over(window).alias("part_no")
        )
        .filter(F.col("part_no") > 1)
        .select("_carried")
    )
