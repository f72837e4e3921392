"""Joins that enrich rows with aggregates and dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, row_count
from shelfloom.operators.ordering import with_row_number_and_count
from shelfloom.workspace import materialize

MAX_HOT_GROUPS = 10_000
NUM_SALT_BUCKETS = 1024


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the table if its size allows and shuffles otherwise.
    The null-safe condition also gives the table its own shuffle, even if it was just grouped by
    the same keys. Adaptive query execution needs this to split a hot key across tasks.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_key: ColumnOrName,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table with one row per key, salting the join to avoid skew.

    The lookup table is broadcast if it is small enough. Otherwise ``rows`` is salted by
    ``row_key``, and each lookup row is replicated only for the salts that occur with its key, so
    rare keys add no overhead. If given, ``origin`` is scanned for these key/salt pairs instead;
    ``rows`` must derive from it with ``key`` and ``row_key`` unchanged. Null keys never match.
    """
    output_cols = [*rows.columns, *lookup_df.drop(key).columns]
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, "left").select(output_cols)
    salt = F.pmod(F.xxhash64(row_key), F.lit(NUM_SALT_BUCKETS)).alias("_salt")
    salted_lookup_df = (
        (origin or rows).select(key, salt).distinct().join(lookup_df, key)
    )
    return (
        rows.select("*", salt)
        .join(salted_lookup_df, [key, "_salt"], "left")
        .select(output_cols)
    )


def join_group_stats(
    rows: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    count_col: str,
    row_key: str,
) -> DataFrame:
    """Join per-group statistics back to their source rows, handling skewed keys.

    ``group_stats`` has one row per key, with the group's row count in ``count_col``. A group is hot
    if it holds more than ``1 / MAX_HOT_GROUPS`` of all rows, so hot groups are few enough to
    broadcast. Their rows are salted by ``row_key`` so they do not skew the join for other groups.
    """
    stats_struct = F.struct(
        *[name for name in group_stats.columns if name not in (*keys, count_col)]
    )
    group_stats = materialize(group_stats.withColumn("_salt", F.lit(0).cast("bigint")))
    is_hot = (
        F.col(count_col)
        > global_aggregate(group_stats, F.sum(count_col)) / MAX_HOT_GROUPS
    )
    hot_stats = group_stats.filter(is_hot).select(*keys, stats_struct.alias("_hot"))
    all_stats = group_stats.select(*keys, "_salt", stats_struct.alias("_other"))

    salt = F.when(F.col("_hot").isNotNull(), F.xxhash64(row_key)).otherwise(0)
    salted_df = join_lookup(rows, F.broadcast(hot_stats), keys).withColumn(
        "_salt", salt
    )
    return (
        join_lookup(salted_df, all_stats, [*keys, "_salt"])
        .withColumn("_figures", F.coalesce("_hot", "_other"))
        .select(*rows.columns, "_figures.*")
    )


def join_dimension(
    rows: DataFrame, dim_df: DataFrame, key: str, row_key: str
) -> DataFrame:
    """Left join a dimension table, such as a catalog, whose keys mostly match many rows.

    Unlike :func:`join_lookup_salted`, this salts only hot keys. Salting every key would produce
    roughly one copy of a dimension row per input row.
    """
    if fits_broadcast(dim_df):
        return join_lookup_salted(rows, dim_df, key, row_key)
    dim_with_counts = (
        rows.groupBy(key).agg(row_count("_size")).join(dim_df, key, "left")
    )
    return join_group_stats(rows, dim_with_counts, [key], "_size", row_key)


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery, for use in a column expression."""
    return rows.agg(aggregate).scalar()


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over the whole table to each of its rows, without a global window."""
    agg_struct = F.struct(*[value.alias(name) for name, value in aggregates.items()])
    return rows.withColumn("_overall", global_aggregate(rows, agg_struct)).select(
        *rows.columns, "_overall.*"
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into a single row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def build_matrix_grid(
    row_headers: DataFrame, column_headers: DataFrame, column_key: str
) -> DataFrame:
    """Build the Cartesian product of row and column headers, so a report can show empty cells.

    Both inputs must have one row per header. Row headers are exploded by column number and then
    equi-joined to the column headers, so neither side is collected to the driver.
    """
    indexed_headers, num_columns = with_row_number_and_count(
        column_headers, [column_key], "_column_no"
    )
    column_index = F.explode(F.sequence(F.lit(1), F.lit(max(num_columns, 1))))
    return (
        row_headers.withColumn("_column_no", column_index)
        .join(indexed_headers, "_column_no")
        .drop("_column_no")
    )
