"""Data quality rules that validate and deduplicate the raw sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom import labels
from shelfloom.functions.arithmetic import clip_lower, one_if_zero, row_count
from shelfloom.operators.dedup import first_per_key
from shelfloom.operators.partitioning import hot_key_condition, repartition_by_keys
from shelfloom.sources import schemas
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables

MAX_LISTING_PRICE = 10_000

ORDER_COLUMNS = "order_id row_no gross paid refund province created_at paid_at".split()
LINE_VALUE_COLUMNS = [name for name in schemas.CHANNEL_LINES.types if name != ROW_NO]


def clip_amounts(orders: DataFrame) -> DataFrame:
    """Clip negative order amounts to zero and cap refunds at the amount paid."""
    paid = clip_lower("paid", 0)
    amounts = {
        "gross": clip_lower("gross", 0),
        "paid": paid,
        "refund": F.least(clip_lower("refund", 0), paid),
    }
    return orders.withColumns(amounts)


def cleaned_orders(orders: DataFrame) -> DataFrame:
    """Return the first valid row per order, ignoring duplicates and later revisions."""
    valid_df = clip_amounts(orders.dropna(subset="order_id")).select(ORDER_COLUMNS)
    return first_per_key(valid_df, ["order_id"], ROW_NO)


def cleaned_listings(snapshots: DataFrame) -> DataFrame:
    """Return the first snapshot per listing and shop, clipping price and counts to valid ranges."""
    sale_count = clip_lower("sale_count", 0)
    filled_df = snapshots.dropna(subset="listing_id").fillna(
        {"shop": labels.UNKNOWN_SHOP, "title": labels.UNKNOWN_PRODUCT}
    )
    return first_per_key(filled_df, ["listing_id", "shop"], ROW_NO).withColumns(
        {
            "price": F.least(clip_lower("price", 0), F.lit(MAX_LISTING_PRICE)),
            "sale_count": sale_count,
            "comment_count": F.least(clip_lower("comment_count", 0), sale_count),
        }
    )


def valid_lines(dated_lines: DataFrame) -> DataFrame:
    """Drop lines without an order ID, fill null dimensions and clip negative values to zero.

    An amount is recomputed if quantity times unit price deviates from it by more than 50%.
    """
    filled_df = dated_lines.dropna(subset="order_id").fillna(
        {
            "customer_id": labels.UNKNOWN_CUSTOMER,
            "product_id": labels.UNKNOWN_PRODUCT,
            "sales_region": labels.UNKNOWN_REGION,
            "province": labels.UNKNOWN_PROVINCE,
            "city": labels.UNKNOWN_CITY,
        }
    )
    clipped_df = filled_df.withColumns(
        {name: clip_lower(name, 0) for name in ("qty", "unit_price", "amount")}
    )
    reported_amount = F.col("amount")
    computed_amount = F.col("qty").cast("decimal(12,0)") * F.col("unit_price")
    exceeds_tolerance = 2 * F.abs(reported_amount - computed_amount) > one_if_zero(
        reported_amount
    )
    return clipped_df.withColumn(
        "amount", F.when(exceeds_tolerance, computed_amount).otherwise(reported_amount)
    )


def cleaned_lines(
    dated_lines: DataFrame,
    partition_cols: Sequence[str] = LINE_VALUE_COLUMNS,
    by_sorting: bool = False,
) -> DataFrame:
    """Validate and deduplicate lines, keeping the ``row_no`` of each line's first occurrence.

    Lines are repartitioned by ``partition_cols``. With ``by_sorting``, a task holds its lines once
    rather than in two hash tables. It also buffers every duplicate, so use this option only when
    group sizes have been checked.
    """
    valid_df = repartition_by_keys(valid_lines(dated_lines), partition_cols)
    if by_sorting:
        dedup_window = Window.partitionBy(LINE_VALUE_COLUMNS)
        # Any duplicate can be kept; ordering by a constant avoids shuffling an unused ``row_no``.
        duplicate_rank = F.row_number().over(dedup_window.orderBy(F.lit(0)))
        ranked_df = valid_df.withColumns(
            {ROW_NO: F.min(ROW_NO).over(dedup_window), "copy_no": duplicate_rank}
        )
        deduplicated_df = ranked_df.filter(F.col("copy_no") == 1)
    else:
        deduplicated_df = valid_df.groupBy(LINE_VALUE_COLUMNS).agg(
            F.min(ROW_NO).alias(ROW_NO)
        )
    return deduplicated_df.select(ROW_NO, *LINE_VALUE_COLUMNS)


def cleaned_lines_by_order(dated_lines: DataFrame) -> DataFrame:
    """Apply :func:`cleaned_lines`, partitioning by ``order_id``.

    Co-locating an order's lines improves shuffle compression and lets orders be counted within
    each partition. To avoid skew, a first pass detects hot keys, whose lines are distributed
    across all partitions instead.
    """
    is_hot_key = hot_key_condition(dated_lines.dropna(subset="order_id"), "order_id")
    if is_hot_key is None:
        return cleaned_lines(dated_lines, ["order_id"], by_sorting=True)
    non_skewed_df = cleaned_lines(
        dated_lines.filter(~is_hot_key), ["order_id"], by_sorting=True
    )
    return non_skewed_df.unionByName(cleaned_lines(dated_lines.filter(is_hot_key)))


def cleaned_products(catalog: DataFrame) -> DataFrame:
    """Fill null product names and categories, and clip negative prices to zero."""
    fill_values = {
        "product_name": labels.UNKNOWN_PRODUCT,
        "subcategory": labels.UNKNOWN_SUBCATEGORY,
        "category": labels.UNKNOWN_CATEGORY,
    }
    return (
        catalog.fillna(fill_values)
        .withColumn("list_price", clip_lower("list_price", 0))
        .drop(ROW_NO)
    )


def reconcile_row_counts(raw_df: DataFrame, rows_kept: int) -> dict[str, int]:
    """Return the number of rows read, kept and dropped for a sheet."""
    rows_read = raw_df.count()
    return {
        "rows_read": rows_read,
        "rows_kept": rows_kept,
        "rows_dropped": rows_read - rows_kept,
    }


def clean_retail_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the retail export to one typed, valid row per order."""
    tables = Tables(spark, data_dir)
    return _write_and_report(
        Output(spark, out_dir),
        "clean_retail_orders",
        tables.raw(schemas.RETAIL_ORDERS),
        cleaned_orders(tables.located_orders()),
        F.count_if(F.col("created_at").isNull()).alias("without_created_at"),
        F.count_if(F.col("paid_at").isNull()).alias("without_paid_at"),
    )


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the daily snapshots to one row per listing and shop."""
    tables = Tables(spark, data_dir)
    raw_df = tables.raw(schemas.LISTING_SNAPSHOTS)
    cleaned_df = cleaned_listings(tables.snapshots())
    return _write_and_report(
        Output(spark, out_dir), "clean_listings", raw_df, cleaned_df
    )


def clean_channel_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the wholesale lines, reconcile their amounts and remove duplicates."""
    tables = Tables(spark, data_dir)
    raw_df = tables.raw(schemas.CHANNEL_LINES)
    cleaned_df = cleaned_lines(tables.dated_lines())
    return _write_and_report(
        Output(spark, out_dir), "clean_channel_lines", raw_df, cleaned_df
    )


def clean_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the catalog to one row per product."""
    tables = Tables(spark, data_dir)
    raw_df = tables.raw(schemas.PRODUCT_CATALOG)
    cleaned_df = cleaned_products(tables.catalog())
    return _write_and_report(
        Output(spark, out_dir), "clean_products", raw_df, cleaned_df
    )


def _write_and_report(
    out: Output,
    name: str,
    raw_df: DataFrame,
    cleaned_df: DataFrame,
    *extra_aggs: Column,
) -> DataFrame:
    output_df = out.table(name, cleaned_df)
    metrics = collect_metrics(output_df.agg(row_count("rows_kept"), *extra_aggs))
    out.figures(
        f"{name}_rows", reconcile_row_counts(raw_df, metrics["rows_kept"]) | metrics
    )
    return format_output(output_df)
