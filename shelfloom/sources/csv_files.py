"""CSV readers and writers that share a spreadsheet-compatible dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
# Exclude whitespace-only lines: the single-line reader skips them, but multiLine mode does not.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00- ]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 part files to a new directory, each with a byte-order mark (BOM) and header.

    Spreadsheet applications need the BOM to decode Chinese text correctly.
    """
    first_column = df.columns[0]
    bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    bom_df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read :func:`write_csv` output, with or without a BOM. Empty strings are read as null."""
    options = {**_CSV_OPTIONS, "lineSep": "\n", "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV exported by another application, with all columns as strings.

    An initial scan checks whether every line is a complete record. If so, large files are split
    across tasks. Embedded newlines or malformed quotes force multiLine mode (one task per file).
    """
    is_splittable = (
        spark.read.text(path)
        .filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    return spark.read.options(**_CSV_OPTIONS, multiLine=not is_splittable).csv(path)
