"""Helpers for running NumPy code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfloom.llm.arrays import run_offsets
from shelfloom.operators.ordering import with_running_totals
from shelfloom.workspace import materialize, release, distribute_package

SLICE_SIZE = 1 << 20

Batches = Iterator[pa.RecordBatch]


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def decoded(texts: pa.Array) -> list[str]:
    """Decode byte strings as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def slice_batches(batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE) -> Batches:
    """Split batches into slices with about ``size`` bytes, or list elements, in the first column.

    Intermediate arrays are many times larger than their input, so this bounds a task's memory.
    Rows are never split: a slice may exceed ``size``, but by less than its first row.
    """
    for batch in batches:
        column = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        ends = np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)
        for start, end in pairwise(run_offsets(ends // size)):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the executors."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_computed_columns(
    df: DataFrame, func: Callable[..., list], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle.

    ``func`` receives a slice of the inputs as Arrow arrays and returns each new column's values.
    """
    distribute_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(output_schema).types

    def evaluate(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, structs)):
            columns = map(pa.array, func(*batch.columns), arrow_types)
            yield pa.StructArray.from_arrays(list(columns), output_schema.names)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on it.
    compute_udf = F.arrow_udf(evaluate, output_schema).asNondeterministic()
    input_struct = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bounded_blocks(df: DataFrame, weight: Column, limit: int) -> Iterator[pa.Table]:
    """Collect search queries to the driver block by block. Empty input yields one empty block.

    Blocks are split on the running total of ``weight``, with a minimum of 1 per row. Excluding its
    heaviest row, no block's weight exceeds ``limit``, even with skewed weights or duplicate rows.
    """
    weight = F.greatest(weight.cast("bigint"), F.lit(1))
    (total_weight,) = df.agg(F.sum(weight)).first()
    if (total_weight or 0) <= limit:
        yield df.toArrow()
        return
    end_col = unique_column_name(df, "end")
    cumulative_df = materialize(
        with_running_totals(df, [], [F.xxhash64(*df.columns)], {end_col: weight})
    )
    for start in range(0, total_weight, limit):
        # The table is sorted by running total, so Parquet statistics prune the other blocks' rows.
        if (
            block := cumulative_df.where(
                F.col(end_col).between(start + 1, start + limit)
            )
            .drop(end_col)
            .toArrow()
        ):
            yield block
    release(cumulative_df)


@contextmanager
def scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit. Materialize dependent results before exiting."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
