"""Parsers for spreadsheet cells, where every value is a manually entered string.

These expressions run on every raw row, so each has a fast path for clean cells and only trims or
replaces characters in dirty ones. They are also kept short: Spark codegen emits one method for a
whole row, and the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# 12 integer digits and 6 decimal places: the widest decimal that Spark stores in a single long.
MONEY = "decimal(18,6)"

_NUMBER_PATTERN = r"\A[+-]?\d{1,12}(?:\.\d+)?\z"
_PLAIN_MONEY_PATTERN = r"\A[+-]?\d{1,12}(?:\.\d{1,6})?\z"
# Matches the end of a number with ``_DIGITS`` appended. If the sixth decimal is even and a later
# one is nonzero, group 1 captures the first five decimals and group 3 the sixth plus one.
# Otherwise, group 4 captures the first six decimals.
_DIGITS = "|0123456789"
_EXCESS_DECIMALS_PATTERN = r"(?:(\.\d{5})([02468])0*[1-9]\d*\|\d*\2(\d)|(\.\d{6})|\|).*"
_NUMBER_FORMATTING_CHARS = f"元¥,{WHITE_SPACE}"
_ISO_DATE_PATTERN = r"\A20\d\d-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = (
    r"\A(?:19|[2-9]\d)\d\d[-/]\d\d?[-/]\d\d?"
    r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?\z"
)


def text(cell: ColumnOrName) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty."""
    cell = as_column(cell)
    ends = cell, F.substring(cell, -1, 1)
    low, high = F.least(*ends), F.greatest(*ends)
    # There is no whitespace in visible ASCII or above U+3000, which covers Chinese characters.
    is_trimmed = (low >= "\u3001") | ((low >= "!") & (high < "\x7f"))
    return F.when(is_trimmed, cell).otherwise(F.nullif(_trim(cell), F.lit("")))


def first_word(cell: ColumnOrName) -> Column:
    """Extract the text before the first whitespace. The input must already be trimmed."""
    return F.regexp_extract(cell, r"\A\P{IsWhite_Space}*", 0)


def number(cell: ColumnOrName) -> Column:
    """Parse text such as ``¥1,200.50`` or ``12元`` as an exact decimal; 0 if null or invalid.

    Uses round-to-odd: truncate to six decimal places and make the last digit odd if precision was
    lost. This preserves the sign and the ordering against any number with fewer decimal places,
    and cannot overflow.
    """
    cell = as_column(cell)
    rounded = F.regexp_replace(
        F.concat(_clean_number_text(cell), F.lit(_DIGITS)),
        _EXCESS_DECIMALS_PATTERN,
        "$1$3$4",
    )
    return (
        F.when(cell.rlike(_PLAIN_MONEY_PATTERN), cell)
        .otherwise(rounded)
        .try_cast(MONEY)
    )


def parse_integer(cell: ColumnOrName) -> Column:
    """Like :func:`number`, but truncate the fractional part."""
    cell = as_column(cell)
    number_text = F.when(cell.rlike(_NUMBER_PATTERN), cell).otherwise(
        _clean_number_text(cell)
    )
    return F.substring_index(number_text, ".", 1).cast("bigint")


def parse_timestamp_ntz(cell: ColumnOrName) -> Column:
    """Parse text such as ``2025/3/7 9:05`` as a timestamp without time zone; null if invalid."""
    return _normalize_timestamp_text(as_column(cell)).try_cast("timestamp_ntz")


def day(cell: ColumnOrName) -> Column:
    """Parse a date from any format accepted by :func:`parse_timestamp_ntz`."""
    cell = as_column(cell)
    return (
        F.when(cell.rlike(_ISO_DATE_PATTERN), cell)
        .otherwise(_normalize_timestamp_text(cell))
        .try_cast("date")
    )


def _trim(cell: Column) -> Column:
    return F.btrim(cell, F.lit(WHITE_SPACE))


def _clean_number_text(cell: Column) -> Column:
    cleaned = F.translate(cell, _NUMBER_FORMATTING_CHARS, "")
    return F.when(cleaned.rlike(_NUMBER_PATTERN), cleaned).otherwise("0")


def _normalize_timestamp_text(cell: Column) -> Column:
    trimmed = _trim(cell)
    return F.when(
        trimmed.rlike(_TIMESTAMP_PATTERN), F.replace(trimmed, F.lit("/"), F.lit("-"))
    )
