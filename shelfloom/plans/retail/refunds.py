"""Refund rates by province, day and value band. Amounts are used as exported, without clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    safe_divide_money,
    safe_divide,
    divide_if_positive,
    row_count,
    sum_columns,
)
from shelfloom.functions.bands import ORDER_VALUE_BANDS, Bands
from shelfloom.operators.ordering import top_n
from shelfloom.operators.summaries import fill_missing_buckets
from shelfloom.sources.output import format_output
from shelfloom.sources.tables import Tables

MAX_VALID_GROSS = 999_999


def refunds_by_province(
    orders: DataFrame, min_orders: int = 50, count: int = 15
) -> DataFrame:
    """Return the top provinces by refund rate among those with at least ``min_orders`` orders."""
    provinces = (
        orders.groupBy("province")
        .agg(row_count("orders"), *sum_columns("gross", "paid", "refund"))
        .filter(F.col("orders") >= min_orders)
        .withColumns(
            {
                "refund_rate": safe_divide_money("refund", "paid"),
                "unpaid_rate": safe_divide(F.col("gross") - F.col("paid"), "gross"),
            }
        )
    )
    return top_n(
        provinces, count, [F.desc_nulls_last("refund_rate"), "province"], "refund_rank"
    )


def refunds_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate payments and refunds by order creation date."""
    return (
        orders.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("order_day"))
        .agg(row_count("orders"), *sum_columns("paid", "refund"))
        .withColumn("refund_rate", safe_divide("refund", "paid"))
    )


def refunds_by_band(orders: DataFrame, bands: Bands = ORDER_VALUE_BANDS) -> DataFrame:
    """Compute the refund rate per order value band, including empty bands."""
    gross = F.col("gross")
    is_valid = (
        F.col("created_at").isNotNull() & (gross > 0) & (gross <= MAX_VALID_GROSS)
    )
    band_totals = (
        orders.filter(is_valid)
        .groupBy(bands.index(gross).alias("place"))
        .agg(row_count("orders"), *sum_columns("paid", "refund"))
    )
    return fill_missing_buckets(band_totals, "place", len(bands.labels)).select(
        bands.label_at("place").alias("band"),
        (F.col("place") + 1).alias("band_no"),
        "orders",
        "paid",
        "refund",
        divide_if_positive("refund", "paid").alias("refund_rate"),
    )


def province_refund_ranking(
    spark: SparkSession, data_dir: str, min_orders: int = 50, count: int = 15
) -> DataFrame:
    """Rank provinces by refunds as a share of the amount paid."""
    return format_output(
        refunds_by_province(
            Tables(spark, data_dir).located_orders(), min_orders, count
        ),
        "province refund_rank orders gross paid refund refund_rate unpaid_rate",
    )


def daily_refund_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order counts, payments, refunds and refund rates."""
    return format_output(refunds_by_day(Tables(spark, data_dir).orders()))


def refund_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare refund rates across order value bands."""
    return format_output(refunds_by_band(Tables(spark, data_dir).orders()))
