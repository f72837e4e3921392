"""Column expressions for calendar attributes and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, as_column, flag
from shelfloom.functions.bands import Bands

# Months with major promotions, and months with high overall demand.
PROMO_MONTHS = (6, 11, 12)
PEAK_MONTHS = (6, 7, 8, 11, 12)

# Seasons by month, and the phases of the November sale by day of the month.
_SEASONS = Bands((2, 5, 8, 11), ("冬", "春", "夏", "秋", "冬"))
_SALE_PHASES = Bands((9, 10, 11, 14), ("日常", "预热期", "爆发期", "返场期", "日常"))


def is_weekend(time: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, or 0 for other days and nulls."""
    return flag(F.weekday(time) >= 5)


def is_promo_month(month: ColumnOrName) -> Column:
    """Return 1 for months with major promotions, otherwise 0."""
    return flag(as_column(month).isin(*PROMO_MONTHS))


def is_peak_month(month: ColumnOrName) -> Column:
    """Return 1 for peak-demand months, otherwise 0."""
    return flag(as_column(month).isin(*PEAK_MONTHS))


def season(day: ColumnOrName) -> Column:
    """Return the season label, with spring defined as March to May."""
    return _SEASONS.label(F.month(day))


def sale_phase(day: ColumnOrName) -> Column:
    """Return the sale phase: warm-up (10th), peak (11th), extended (12th-14th) or regular."""
    return _SALE_PHASES.label(F.dayofmonth(day))


def month_start(day: ColumnOrName) -> Column:
    """Truncate to the first of the month, a much cheaper grouping key than a month string."""
    return F.trunc(day, "month")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed fractional seconds; negative if ``end`` is earlier, null if either is null."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Like :func:`seconds_between`, in hours."""
    return seconds_between(start, end) / 3600
