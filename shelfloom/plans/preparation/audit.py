"""Data quality audit: counts of rows dropped during cleaning, by reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions import cells
from shelfloom.functions.arithmetic import safe_divide, row_count
from shelfloom.operators.joins import combine_summaries
from shelfloom.plans.preparation import cleaning
from shelfloom.sources import schemas
from shelfloom.sources.tables import Tables
from shelfloom.sources.typed import ORDER_DATE_CUTOFF


def audit_sheet(
    raw_df: DataFrame, cleaned_df: DataFrame, key_col: str, date_col: str | None = None
) -> DataFrame:
    """Return one row of counts by first matching outcome: no key, bad date, duplicate or kept."""
    has_key = cells.text(key_col).isNotNull()
    has_valid_date = (
        cells.day(date_col) < ORDER_DATE_CUTOFF if date_col else F.lit(True)
    )
    raw_counts = raw_df.agg(
        row_count("rows_read"),
        F.count_if(has_key).alias("keyed"),
        F.count_if(has_key & has_valid_date).alias("valid"),
    )
    rows_read, rows_with_key, rows_valid, rows_kept = map(
        F.col, ("rows_read", "keyed", "valid", "rows_kept")
    )
    return combine_summaries(raw_counts, cleaned_df.agg(row_count("rows_kept"))).select(
        rows_read,
        (rows_read - rows_with_key).alias("without_key"),
        (rows_with_key - rows_valid).alias("bad_dates"),
        (rows_valid - rows_kept).alias("repeats"),
        rows_kept,
        safe_divide(rows_kept, rows_read).alias("kept_share"),
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each raw sheet during cleaning, by reason."""
    tables = Tables(spark, data_dir)
    lines = cleaning.cleaned_lines(tables.dated_lines())
    audit_args_by_sheet = {
        schemas.RETAIL_ORDERS: (
            cleaning.cleaned_orders(tables.located_orders()),
            "order_id",
        ),
        schemas.LISTING_SNAPSHOTS: (
            cleaning.cleaned_listings(tables.snapshots()),
            "listing_id",
        ),
        schemas.CHANNEL_LINES: (lines, "order_id", "order_date"),
        schemas.PRODUCT_CATALOG: (tables.catalog(), "product_id"),
    }
    audits = [
        audit_sheet(tables.raw(sheet), *audit_args).select(
            F.lit(sheet.name).alias("sheet"), "*"
        )
        for sheet, audit_args in audit_args_by_sheet.items()
    ]
    return reduce(DataFrame.unionByName, audits)
