"""Summary statistics for the sources as loaded, before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    distinct_counts,
    flag,
    mean,
    fill_null,
    safe_divide,
    divide_if_positive,
    row_count,
    sum_or_zero,
)
from shelfloom.functions.dates import month_start
from shelfloom.labels import UNBRANDED
from shelfloom.operators.joins import combine_summaries
from shelfloom.operators.summaries import label_counts
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables


def summarize_retail(orders: DataFrame) -> DataFrame:
    """Summarize retail orders in one row: row count, totals, refund rate and unpaid share."""
    return orders.agg(
        row_count("retail_rows"),
        *[
            sum_or_zero(name).alias(f"retail_{name}")
            for name in ("gross", "paid", "refund")
        ],
        divide_if_positive(sum_or_zero("refund"), sum_or_zero("paid")).alias(
            "refund_rate"
        ),
        F.avg(flag(F.col("paid") == 0)).alias("unpaid_share"),
    )


def summarize_marketplace(snapshots: DataFrame) -> DataFrame:
    """Summarize listing snapshots in one row: counts, sales, price statistics and comment rate."""
    return snapshots.agg(
        row_count("listing_rows"),
        *distinct_counts(shops=fill_null("shop", UNBRANDED)),
        sum_or_zero("sale_count").alias("listing_sales"),
        sum_or_zero(F.col("price") * F.col("sale_count")).alias("gmv"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean("price").alias("avg_price"),
        safe_divide(
            sum_or_zero("comment_count"), clip_lower(sum_or_zero("sale_count"), 1)
        ).alias("comment_rate"),
    )


def summarize_wholesale(dated_lines: DataFrame) -> DataFrame:
    """Summarize wholesale lines in one row: row count, total amount and distinct counts."""
    return dated_lines.agg(
        row_count("channel_rows"),
        sum_or_zero("amount").alias("channel_amount"),
        *distinct_counts(
            orders="order_id",
            customers="customer_id",
            provinces="province",
            cities="city",
            months=month_start("order_date"),
        ),
    )


def preview_sheet(df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows, filtering by row number so only those rows are parsed."""
    row_numbers = df.select(ROW_NO).orderBy(ROW_NO).limit(count)
    (max_row_no,) = row_numbers.agg(F.max(ROW_NO)).first()
    return df.filter(F.col(ROW_NO) <= F.lit(max_row_no)).orderBy(ROW_NO).limit(count)


def source_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preview_rows: int = 1000,
) -> DataFrame:
    """Return one row of metrics for all sources, and export a preview of the wholesale lines."""
    tables = Tables(spark, data_dir)
    out = Output(spark, out_dir)
    lines = tables.dated_lines()
    catalog = tables.catalog()
    out.report("products_per_category", label_counts(catalog, "category", "products"))
    out.csv("channel_lines_preview", preview_sheet(lines, preview_rows))
    return format_output(
        combine_summaries(
            summarize_retail(tables.orders()),
            summarize_marketplace(tables.snapshots()),
            summarize_wholesale(lines),
            catalog.agg(row_count("products")),
        )
    )
