"""Exact quartiles and percentile ranks for tables of any size.

Spark's ``percentile`` collects every distinct value in one task. This module counts rows per narrow
value range instead, and sorts only the few ranges that contain a quartile.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count
from shelfloom.operators.joins import join_group_stats, global_aggregate
from shelfloom.operators.ordering import with_row_number, with_running_totals

_RANGE_KEYS = ["column_no", "range_no"]
_RANGES_PER_LOG_UNIT = 64
# Above this total row count, ranges are sorted in parallel and only the required rows are collected.
_MAX_COLLECT_ROWS = 20_000


@dataclass(frozen=True)
class Quartiles:
    """The linearly interpolated quartiles of one column; all None if it has no values.

    ``boundaries`` holds, per quartile, the value and tie-breaker of the last row at or before it.
    """

    size: int
    lower: Decimal | float | None = None
    median: Decimal | float | None = None
    upper: Decimal | float | None = None
    boundaries: tuple[tuple[Any, Any], ...] = ()

    @property
    def cuts(self) -> tuple[Any, Any, Any]:
        return self.lower, self.median, self.upper


def quartiles(
    df: DataFrame, columns: Sequence[str], tie_breaker: str | None = None
) -> list[Quartiles]:
    """Compute the quartiles of several non-null numeric columns together, in two passes.

    Ties are ordered by ``tie_breaker``, or by a row hash if it is omitted, so that heavily skewed
    values can still be sorted in parallel.
    """
    tie_col = F.col(tie_breaker) if tie_breaker else F.xxhash64(*df.columns)
    values = df.select(_unpivot_columns(columns), tie_col.alias("tie"))
    signed_log = F.signum("value") * F.log1p(F.abs("value"))
    values = values.withColumn("range_no", F.floor(signed_log * _RANGES_PER_LOG_UNIT))
    # Range widths grow geometrically, so the number of ranges collected is bounded for any input.
    ranges = sorted(values.groupBy(_RANGE_KEYS).count().collect())
    num_rows = sum(count for *_, count in ranges) // len(columns)
    if num_rows == 0:
        return [Quartiles(num_rows) for _ in columns]

    offsets = [divmod((num_rows - 1) * quartile, 4) for quartile in (1, 2, 3)]
    starts = range(1, num_rows * len(columns) + 1, num_rows)
    indices = {
        offset + delta for offset, remainder in offsets for delta in (0, remainder > 0)
    }
    rows_by_pos = _get_rows_at_positions(
        values, ranges, [start + i for start in starts for i in indices]
    )
    return [
        _interpolate_quartiles(rows_by_pos, start, offsets, num_rows)
        for start in starts
    ]


def _get_rows_at_positions(
    values: DataFrame, ranges: list[Row], positions: list[int]
) -> dict[int, Row]:
    """Return the rows at the given 1-based positions in sort order, using per-range row counts."""
    ends = list(accumulate(count for *_, count in ranges))
    range_by_pos = {pos: bisect_left(ends, pos) for pos in positions}
    selected = sorted(set(range_by_pos.values()))
    selected_ends = dict(
        zip(selected, accumulate(ranges[i]["count"] for i in selected))
    )
    pos_by_row_no = {
        pos - ends[i] + selected_ends[i]: pos for pos, i in range_by_pos.items()
    }

    predicate = " OR ".join(
        "column_no = {} AND range_no = {}".format(*ranges[i]) for i in selected
    )
    filtered = values.filter(predicate).drop("range_no")
    if selected_ends[selected[-1]] <= _MAX_COLLECT_ROWS:
        sorted_rows = (
            filtered.orderBy(filtered.columns).limit(max(pos_by_row_no)).collect()
        )
        return {pos: sorted_rows[row_no - 1] for row_no, pos in pos_by_row_no.items()}
    numbered = with_row_number(filtered, filtered.columns, "place")
    matched_rows = numbered.filter(F.col("place").isin(*pos_by_row_no)).collect()
    return {pos_by_row_no[row.place]: row for row in matched_rows}


def _unpivot_columns(columns: Sequence[str]) -> Column:
    return F.posexplode(F.array(*columns)).alias("column_no", "value")


def _interpolate_quartiles(
    rows_by_pos: dict[int, Row],
    start: int,
    offsets: list[tuple[int, int]],
    num_rows: int,
) -> Quartiles:
    cut_points, boundaries = [], []
    for offset, remainder in offsets:
        lower = rows_by_pos[start + offset]
        upper = rows_by_pos[start + offset + 1] if remainder else lower
        numeric_type = float if isinstance(lower.value, float) else Decimal
        cut_points.append(
            lower.value + numeric_type(upper.value - lower.value) * remainder / 4
        )
        boundaries.append((lower.value, lower.tie))
    return Quartiles(num_rows, *cut_points, tuple(boundaries))


def compute_average_ranks(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute 1-based ranks for each of several non-null columns; ties get their average rank.

    ``key`` must be unique. The result contains ``key``, the columns, ``<column>_rank`` for each, and
    the row count as ``ranked_rows``. Only distinct values are sorted, in one sort for all columns.
    """
    values = df.select(key, _unpivot_columns(columns))
    value_counts = values.groupBy("column_no", "value").agg(row_count("ties"))
    ranks = with_running_totals(
        value_counts, ["column_no"], ["value"], {"last_rank": "ties"}
    ).select(
        "column_no",
        "value",
        "ties",
        (F.col("last_rank") - (F.col("ties") - 1) / 2).alias("rank"),
    )
    dtypes = dict(df.dtypes)
    pivot_aggs = []
    for column_no, name in enumerate(columns):
        matches_column = F.col("column_no") == column_no
        pivot_aggs.append(
            F.max(F.when(matches_column, F.col("value"))).cast(dtypes[name]).alias(name)
        )
        pivot_aggs.append(
            F.max(F.when(matches_column, F.col("rank"))).alias(f"{name}_rank")
        )
    ranked_values = join_group_stats(values, ranks, ["column_no", "value"], "ties", key)
    ranked = ranked_values.groupBy(key).agg(*pivot_aggs)
    return ranked.withColumn("ranked_rows", global_aggregate(df, row_count("rows")))
