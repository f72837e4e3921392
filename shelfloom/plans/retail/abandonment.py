"""Analysis of abandoned orders (placed but never paid)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    safe_divide,
    row_count,
    sum_columns,
    sum_or_zero,
)
from shelfloom.functions.bands import BASKET_BANDS
from shelfloom.operators.ordering import top_n
from shelfloom.sources.output import format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables

RECOVERY_SHARE = 0.3


def losses_by_hour_and_band(
    orders: DataFrame, recovery_share: float = RECOVERY_SHARE
) -> DataFrame:
    """Aggregate abandoned order count and value by hour, by value band and overall in one scan."""
    is_abandoned = F.col("paid") == 0
    by_hour_and_band = (
        orders.filter(F.col("created_at").isNotNull())
        .groupBy(
            F.hour("created_at").alias("hour"),
            BASKET_BANDS.label("gross").alias("band"),
        )
        .agg(
            row_count("placed"),
            F.count_if(is_abandoned).alias("orders"),
            sum_or_zero(F.when(is_abandoned, F.col("gross"))).alias("lost_gross"),
        )
        .withColumns({"hour": F.format_string("%02d", "hour"), "total": F.lit("all")})
    )
    measures = ["placed", "orders", "lost_gross"]
    buckets = (
        by_hour_and_band.unpivot(
            measures, ["hour", "band", "total"], "breakdown", "bucket"
        )
        .groupBy("breakdown", "bucket")
        .agg(*sum_columns(*measures))
    )
    total_placed = F.sum("placed").over(Window.partitionBy("breakdown"))
    return (
        buckets.withColumn("recoverable", F.col("lost_gross") * recovery_share)
        .withColumn("order_share", safe_divide("orders", total_placed))
        .filter(F.col("orders") > 0)
        .drop("placed")
    )


def top_abandoned_by_value(
    orders: DataFrame, gross_threshold: int = 100, count: int = 20
) -> DataFrame:
    """Return the highest-value abandoned orders worth more than ``gross_threshold``."""
    is_eligible = (
        F.col("created_at").isNotNull()
        & (F.col("paid") == 0)
        & (F.col("gross") > gross_threshold)
    )
    return top_n(
        orders.filter(is_eligible), count, [F.desc("gross"), ROW_NO], "gross_rank"
    )


def abandoned_order_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lost and recoverable revenue from unpaid orders, by hour and by value band."""
    return format_output(losses_by_hour_and_band(Tables(spark, data_dir).orders()))


def top_abandoned_orders(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """List the highest-value unpaid orders for payment reminders."""
    return format_output(
        top_abandoned_by_value(Tables(spark, data_dir).located_orders(), count=count),
        "row_no gross_rank order_id gross province created_at",
    )
