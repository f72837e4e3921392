"""Parse raw tables into typed columns, without clipping, labelling or deduplication.

All transformations are row-level, so batch and streaming jobs share the same parsing logic.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.functions import cells
from shelfloom.functions.arithmetic import fill_null
from shelfloom.labels import UNKNOWN

# Wholesale order dates on or after this cutoff are treated as data entry errors.
ORDER_DATE_CUTOFF = datetime.date(2030, 1, 1)


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse wholesale lines, leaving ``order_date`` as a string."""
    return _parse_columns(
        raw_df,
        texts=(
            "order_id",
            "customer_id",
            "sales_region",
            "province",
            "city",
            "product_id",
        ),
        numbers=("unit_price", "amount"),
    ).withColumn("qty", cells.parse_integer("qty"))


def parse_dated_lines(raw_df: DataFrame) -> DataFrame:
    """Parse wholesale lines, keeping those with a parseable ``order_date`` before the cutoff."""
    # The generator blocks predicate pushdown, so the date is parsed once rather than in both
    # the filter and the projection.
    dated_df = raw_df.withColumn(
        "order_date", F.explode(F.array(cells.day("order_date")))
    )
    return parse_lines(dated_df.filter(F.col("order_date") < ORDER_DATE_CUTOFF))


def parse_products(raw_df: DataFrame) -> DataFrame:
    """Parse the product catalog."""
    return _parse_columns(
        raw_df,
        texts=("product_id", "product_name", "subcategory", "category"),
        numbers=("list_price",),
    )


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Parse the retail order export."""
    return _parse_columns(
        raw_df, texts=("order_id", "address"), numbers=("gross", "paid", "refund")
    )


def with_province(orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``province`` from the first word of the address, mapping aliases to official names."""
    alias_lookup = aliases.select(
        "short_name", F.col("province").alias("official_name")
    )
    return (
        orders.withColumn("short_name", cells.first_word("address"))
        .join(alias_lookup, "short_name", "left")
        .select(
            *orders.columns,
            F.coalesce("official_name", "short_name", F.lit(UNKNOWN)).alias("province"),
        )
    )


def parse_snapshots(raw_df: DataFrame) -> DataFrame:
    """Parse daily snapshots of marketplace listings."""
    return _parse_columns(
        raw_df,
        texts=("listing_id", "title", "shop"),
        numbers=("price",),
        counts=("sale_count", "comment_count"),
    )


def parse_stock_counts(raw_df: DataFrame) -> DataFrame:
    """Parse warehouse stock counts."""
    return _parse_columns(raw_df, texts=("product_id",), counts=("stock",))


def parse_price_uploads(raw_df: DataFrame) -> DataFrame:
    """Parse products uploaded for discount planning; a missing ``total_qty`` stays null."""
    return _parse_columns(
        raw_df,
        texts=("product_id", "product_name", "subcategory", "category"),
        numbers=("price",),
        counts=("stock",),
    )


def _parse_columns(
    raw_df: DataFrame,
    texts: tuple[str, ...],
    numbers: tuple[str, ...] = (),
    counts: tuple[str, ...] = (),
) -> DataFrame:
    return raw_df.withColumns(
        {
            **{name: cells.text(name) for name in texts},
            **{name: cells.number(name) for name in numbers},
            **{name: fill_null(name, 0) for name in counts},
        }
    )
