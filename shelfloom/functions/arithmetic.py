"""Flag, division and aggregation helpers that handle zero divisors and empty groups."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, leaving expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_match(*cases: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    (condition, value), *rest = cases
    case_expr = F.when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the constant ``default``."""
    return F.coalesce(value, F.lit(default))


def clip_lower(value: ColumnOrName, lower_bound: Any) -> Column:
    """Clip values to at least ``lower_bound``. Nulls also become ``lower_bound``."""
    return F.greatest(value, F.lit(lower_bound))


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, default: float | None = None
) -> Column:
    """Divide as doubles, returning ``default`` if the divisor is 0 or either operand is null.

    For integer operands the quotient is correctly rounded, so comparing it with a threshold or
    another quotient gives the same result as the exact fraction.
    """
    quotient = F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
    return quotient if default is None else fill_null(quotient, float(default))


def safe_divide_money(
    dividend: ColumnOrName, divisor: ColumnOrName, default: float | None = None
) -> Column:
    """Like :func:`safe_divide`, but scale decimals to integers first so 0.1 / 0.3 equals 1 / 3."""
    scale_factor = 1_000_000
    return safe_divide(
        as_column(dividend) * scale_factor, as_column(divisor) * scale_factor, default
    )


def divide_if_positive(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise 0."""
    return F.when(as_column(divisor) > 0, safe_divide(dividend, divisor)).otherwise(0.0)


def one_if_zero(divisor: ColumnOrName) -> Column:
    """Replace a zero divisor with 1."""
    divisor = as_column(divisor)
    return F.when(divisor == 0, 1).otherwise(divisor)


def growth(
    current: ColumnOrName, previous: ColumnOrName, default: float | None = None
) -> Column:
    """Return the relative change from ``previous``; exactly 0 for equal nonzero values."""
    return safe_divide(as_column(current) - as_column(previous), previous, default)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 for an empty group."""
    return fill_null(F.sum(value), 0)


def mean(value: ColumnOrName) -> Column:
    """Return the mean as a double, using the exact sum so it is independent of row order."""
    return safe_divide_money(F.sum(value), F.count(value))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [sum_or_zero(name).alias(name) for name in names]


def row_count(name: str) -> Column:
    """Count the rows in the group, aliased as ``name``."""
    return F.count(F.lit(1)).alias(name)


def distinct_counts(**columns: ColumnOrName) -> list[Column]:
    """Return exact counts of distinct non-null values, each aliased to its keyword."""
    return [F.count_distinct(column).alias(name) for name, column in columns.items()]
