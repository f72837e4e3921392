"""Human-readable number formatting, used only by exports. Jobs return exact values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, as_column

# Display units for large amounts: 万 and 亿.
TEN_THOUSAND = 10**4
HUNDRED_MILLION = 10**8


def in_units(value: ColumnOrName, unit: int, digits: int = 2) -> Column:
    """Divide the value by ``unit`` and round half to even."""
    return F.bround(as_column(value) / unit, digits)


def format_percent(share: ColumnOrName, digits: int = 0) -> Column:
    """Format a fraction as a percentage such as ``12.5%``, preserving nulls."""
    percent = F.bround(as_column(share).cast("double") * 100, digits)
    return F.when(percent.isNotNull(), F.format_string(f"%.{digits}f%%", percent))
