"""Reporting helpers: optional filters, label counts and zero-filled buckets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    ColumnOrName,
    as_column,
    safe_divide,
    row_count,
    sum_columns,
)
from shelfloom.operators.joins import global_aggregate
from shelfloom.operators.partitioning import repartition_by_keys


def filter_by_values(
    rows: DataFrame, **filters: Collection[Any] | str | None
) -> DataFrame:
    """Keep rows where each given column has one of its allowed values. None skips that filter."""
    for column, allowed in filters.items():
        if allowed is not None:
            values = [allowed] if isinstance(allowed, str) else list(allowed)
            rows = rows.filter(F.col(column).isin(values))
    return rows


def filter_by_range(
    rows: DataFrame, column: str, lower: Any = None, upper: Any = None
) -> DataFrame:
    """Keep rows with ``column`` between ``lower`` and ``upper``, inclusive. None means unbounded."""
    if lower is not None:
        rows = rows.filter(F.col(column) >= lower)
    if upper is not None:
        rows = rows.filter(F.col(column) <= upper)
    return rows


def label_counts(
    rows: DataFrame, label_cols: str | list[str], count_col: str
) -> DataFrame:
    """Count rows per label as ``count_col``, and add each label's ``share`` of all rows."""
    counts = rows.groupBy(label_cols).agg(row_count(count_col))
    return counts.withColumn(
        "share", safe_divide(count_col, global_aggregate(counts, F.sum(count_col)))
    )


def count_distinct_per_key(rows: DataFrame, key: str, **columns: str) -> DataFrame:
    """Compute exact counts of distinct non-null values per key, for columns of the same type.

    Intended for high-cardinality columns. Rows are partitioned by key and value, so each task holds
    only a fraction of the values, even for a hot key.
    """
    values = rows.select(
        key, F.posexplode(F.array(*columns.values())).alias("_column", "_value")
    )
    counts = [
        F.count(F.when(F.col("_column") == column_no, F.col("_value"))).alias(name)
        for column_no, name in enumerate(columns)
    ]
    return (
        repartition_by_keys(values, values.columns).distinct().groupBy(key).agg(*counts)
    )


def fill_missing_buckets(totals: DataFrame, bucket: str, num_buckets: int) -> DataFrame:
    """Zero-fill missing buckets, such as hours or bands, from 0 to ``num_buckets - 1``."""
    spine = totals.sparkSession.range(num_buckets, numPartitions=1)
    buckets = spine.select(F.col("id").cast("int").alias(bucket))
    measures = [name for name in totals.columns if name != bucket]
    return (
        totals.unionByName(buckets, allowMissingColumns=True)
        .groupBy(bucket)
        .agg(*sum_columns(*measures))
    )


def grand_total(column: str) -> Column:
    """Sum over an unpartitioned window. Use only on fixed-size tables, such as 24 hourly totals."""
    return F.sum(column).over(Window.partitionBy())


def unpivot_values(
    values: Mapping[Any, ColumnOrName], label_col: str, value_col: str
) -> Column:
    """Unpivot each row into one row per entry, with columns ``label_col`` and ``value_col``."""
    entries = [
        F.struct(F.lit(label).alias(label_col), as_column(column).alias(value_col))
        for label, column in values.items()
    ]
    return F.inline(F.array(*entries))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values, such as a model's coefficients."""
    names = [column.split()[0] for column in schema.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)
