"""Payment delays, order value distribution and hourly ad bid recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    first_match,
    flag,
    safe_divide,
    row_count,
    sum_columns,
)
from shelfloom.functions.bands import BASKET_BANDS, Bands, map_values
from shelfloom.functions.dates import hours_between
from shelfloom.operators.summaries import fill_missing_buckets, grand_total
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables

# Paid within 24 hours, paid later, never paid.
DELAY_CLASSES = ("当日付款", "延迟付款", "未付款")

PEAK_HOURS = 3
LOW_HOURS = 6
HEALTHY_ORDER_VALUE = 100


def orders_by_payment_delay(orders: DataFrame) -> DataFrame:
    """Count orders per payment delay class, based on elapsed time rather than calendar day."""
    delay_hours = hours_between("created_at", "paid_at")
    class_index = first_match(
        (delay_hours < 24, 0), (delay_hours >= 24, 1), otherwise=2
    )
    dated_orders = orders.filter(F.col("created_at").isNotNull())
    class_counts = dated_orders.groupBy(class_index.alias("place")).agg(
        row_count("orders")
    )
    return fill_missing_buckets(class_counts, "place", len(DELAY_CLASSES)).select(
        map_values("place", dict(enumerate(DELAY_CLASSES))).alias("delay_class"),
        "orders",
        safe_divide("orders", grand_total("orders")).alias("order_share"),
    )


def bids_by_hour(orders: DataFrame) -> DataFrame:
    """Aggregate paid orders for all 24 hours and assign each hour a percentage of the full bid."""
    hourly_totals = (
        _filter_paid(orders)
        .groupBy(F.hour("created_at").alias("order_hour"))
        .agg(row_count("orders"), *sum_columns("paid", "refund"))
    )
    peak_window = Window.orderBy(F.desc("orders"), "order_hour")
    low_window = Window.orderBy("orders", "order_hour")
    hourly_stats = fill_missing_buckets(hourly_totals, "order_hour", 24).withColumns(
        {
            "refund_rate": safe_divide("refund", "paid", default=0),
            "order_share": safe_divide("orders", grand_total("orders"), default=0),
            "is_peak": flag(F.row_number().over(peak_window) <= PEAK_HOURS),
            "is_low": flag(F.row_number().over(low_window) <= LOW_HOURS),
        }
    )
    bid_pct = first_match(
        (F.col("is_peak") == 1, 100),
        (F.col("order_share") > 0.05, 80),
        (F.col("order_share") < 0.02, 50),
        otherwise=70,
    )
    return hourly_stats.withColumn("bid_pct", bid_pct)


def diagnose_order_values(orders: DataFrame, bands: Bands = BASKET_BANDS) -> DataFrame:
    """Aggregate paid orders per value band and add an overall diagnosis of average order value."""
    band_totals = (
        _filter_paid(orders)
        .groupBy(bands.index("paid").alias("place"))
        .agg(row_count("orders"), *sum_columns("paid"))
        .withColumn("small_orders", F.when(F.col("place") == 0, F.col("orders")))
    )
    total_orders = grand_total("orders")
    total_paid = grand_total("paid")
    diagnosis = first_match(
        (2 * grand_total("small_orders") > total_orders, "small_baskets"),
        (total_paid < HEALTHY_ORDER_VALUE * total_orders, "low_value"),
        otherwise="healthy",
    )
    return band_totals.select(
        bands.label_at("place").alias("band"),
        "orders",
        "paid",
        safe_divide("paid", "orders").alias("avg_paid"),
        safe_divide("orders", total_orders).alias("order_share"),
        safe_divide("paid", total_paid).alias("paid_share"),
        safe_divide(total_paid, total_orders).alias("overall_avg_paid"),
        diagnosis.alias("diagnosis"),
    )


def _filter_paid(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("created_at").isNotNull() & (F.col("paid") > 0))


def payment_delay_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders paid within 24 hours, paid later and never paid."""
    return orders_by_payment_delay(Tables(spark, data_dir).orders())


def ad_hour_advice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend an ad bid for each hour of the day based on when paid orders are placed."""
    hourly_bids = bids_by_hour(Tables(spark, data_dir).orders())
    return format_output(
        Output(spark, out_dir).export("ad_hour_advice", hourly_bids, "order_hour")
    )


def order_value_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of paid orders across value bands and why the average may be low."""
    return format_output(diagnose_order_values(Tables(spark, data_dir).orders()))
