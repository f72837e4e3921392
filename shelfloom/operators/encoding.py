"""Label and target encoding. Encodings are DataFrames, so they support any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import fill_null, safe_divide
from shelfloom.functions.bands import map_values
from shelfloom.operators.joins import join_lookup_salted
from shelfloom.operators.ordering import with_row_number
from shelfloom.operators.summaries import unpivot_values


def fit_label_encoding(df: DataFrame, source_cols: Mapping[str, str]) -> DataFrame:
    """Assign zero-based codes to the distinct values of string columns in sort order, nulls first.

    ``source_cols`` maps each encoded column's name to its source column. All columns are read in
    one pass, and the result has the columns ``name``, ``value`` and ``code``.
    """
    distinct_values = df.select(unpivot_values(source_cols, "name", "value")).distinct()
    indexed_df = with_row_number(distinct_values, ["name", "value"], "position")
    offsets = dict.fromkeys(source_cols, 1)
    if len(source_cols) > 1:
        offsets.update(indexed_df.groupBy("name").min("position").collect())
    code = F.col("position") - map_values("name", offsets)
    return indexed_df.select("name", "value", code.cast("int").alias("code"))


def apply_label_encoding(
    df: DataFrame,
    codes: DataFrame,
    source_cols: Mapping[str, str],
    row_keys: Sequence[str] = (),
) -> DataFrame:
    """Add one encoded column per entry of ``source_cols``. Null and unseen values map to 0.

    To avoid skew on frequent values, the join is salted by ``row_keys`` (default: all columns).
    """
    encoded_df = df
    row_key = F.struct(*(row_keys or df.columns))
    for name, source_col in source_cols.items():
        lookup_df = codes.filter(F.col("name") == name).select(
            F.col("value").alias(source_col), F.col("code").alias(name)
        )
        encoded_df = join_lookup_salted(
            encoded_df, lookup_df, source_col, row_key, origin=df
        )
    return encoded_df.withColumns({name: fill_null(name, 0) for name in source_cols})


def count_binary_labels(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Count the ``positives`` (label 1) and ``negatives`` in each group."""
    is_positive = F.col(label_col) == 1
    return df.groupBy(*keys).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def positive_rate() -> Column:
    """Return an aggregate expression that computes the positive rate from label counts."""
    return safe_divide(
        F.sum("positives"), F.sum(F.col("positives") + F.col("negatives"))
    )


def fit_target_encoding(
    label_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Aggregate label counts to the positive rate per ``keys``, in the column ``output_col``."""
    return label_counts.groupBy(*keys).agg(positive_rate().alias(output_col))
