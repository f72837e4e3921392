"""Replenishment planning: days of supply and restock quantities based on daily demand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    first_match,
    row_count,
    sum_columns,
)
from shelfloom.operators.summaries import label_counts
from shelfloom.plans.inventory.items import ONLINE, read_items
from shelfloom.sources.output import Output, format_output

SEASON_START = datetime.date(2025, 4, 1)
MIN_SELLING_DAYS = 60

# Stock statuses, ordered from most to least urgent.
STATUSES = OUT_OF_STOCK, CRITICAL, LOW, ADEQUATE, AMPLE = (
    "已断货",
    "告急",
    "偏低",
    "正常",
    "充足",
)


def plan_restocking(
    items: DataFrame, season_start: datetime.date | str = SEASON_START
) -> DataFrame:
    """Add daily demand, safety stock, days until it is reached, status and restock quantity.

    Wholesale demand is averaged over the days from ``season_start`` to the product's last sale.
    """
    stock = F.col("stock")
    daily_demand = F.col("daily_demand")
    safety_stock = F.col("safety_stock")
    depletion_days = F.col("depletion_days")

    season_days = F.datediff("last_sold", F.lit(season_start)) + 1
    selling_days = clip_lower(season_days, MIN_SELLING_DAYS)
    is_low_stock = stock < 30 * clip_lower(daily_demand, 1)
    safety_days = _per_channel(
        wholesale=F.when(is_low_stock, 7).otherwise(21), online=14
    )
    days_to_safety_stock = F.call_function(
        "div", stock - safety_stock, clip_lower(daily_demand, Decimal("0.1"))
    )
    status = first_match(
        (stock <= 0, OUT_OF_STOCK),
        (stock <= safety_stock, CRITICAL),
        (depletion_days <= 7, LOW),
        (depletion_days <= 30, ADEQUATE),
        otherwise=AMPLE,
    )
    restock_qty = first_match(
        (
            stock <= safety_stock,
            _demand_of(_per_channel(wholesale=60, online=45)) + safety_stock - stock,
        ),
        (depletion_days <= 14, _demand_of(_per_channel(wholesale=30, online=20))),
        otherwise=0,
    )
    total_qty = F.col("total_qty").cast("decimal(19,0)")
    min_safety_stock = _per_channel(wholesale=3, online=2)
    return (
        items.withColumn("daily_demand", F.bround(total_qty / selling_days, 1))
        .withColumn(
            "safety_stock", F.greatest(_demand_of(safety_days), min_safety_stock)
        )
        .withColumn("depletion_days", clip_lower(days_to_safety_stock, 0))
        .withColumns({"status": status, "restock_qty": restock_qty})
    )


def _per_channel(wholesale: Column | int, online: int) -> Column:
    return F.when(F.col("channel") == ONLINE, online).otherwise(wholesale)


def _demand_of(days: Column) -> Column:
    return F.floor(F.col("daily_demand") * days).cast("bigint")


def stock_by_category(plan: DataFrame) -> DataFrame:
    """Aggregate item count, total stock and critical or out-of-stock item count by category."""
    is_critical = F.col("status").isin(OUT_OF_STOCK, CRITICAL)
    return plan.groupBy("category").agg(
        row_count("items"),
        *sum_columns("stock"),
        F.count_if(is_critical).alias("critical_items"),
    )


def stock_status_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season_start: datetime.date | str = SEASON_START,
) -> DataFrame:
    """Compute each item's stock status and restock quantity, and export them sorted by urgency."""
    out = Output(spark, out_dir)
    plan = plan_restocking(read_items(spark, data_dir), season_start).drop("is_counted")
    urgency = F.array_position(F.lit(list(STATUSES)), F.col("status"))
    plan = out.export(
        "stock_status_plan", plan, urgency, "depletion_days", "product_id"
    )
    out.report("items_per_status", label_counts(plan, "status", "items"))
    out.report("stock_per_category", stock_by_category(plan))
    return format_output(
        plan,
        "product_id channel stock daily_demand safety_stock depletion_days status restock_qty",
    )
