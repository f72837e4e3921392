"""Inventory adjustment plans per item and category, based on sales and inventory turnover."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    first_match,
    flag,
    safe_divide,
    row_count,
    sum_columns,
)
from shelfloom.functions.bands import Bands, map_values
from shelfloom.operators.ordering import top_n
from shelfloom.operators.quantiles import quartiles
from shelfloom.operators.summaries import filter_by_values, label_counts
from shelfloom.plans.inventory.items import INVENTORY_COLUMNS, read_items
from shelfloom.plans.products.hotness import DEAD, HOT, NORMAL, SLOW
from shelfloom.sources.output import Output, format_output
from shelfloom.workspace import materialize, run_concurrently

HISTORY_DAYS = 365
FORECAST_DAYS = 30
SAFETY_FACTOR = 1.5

# Stock health by turnover days: low, normal, high and overstocked.
STOCK_HEALTH_BANDS = Bands(
    (30, 90, 180), ("库存偏低", "库存正常", "库存偏高", "库存积压")
)

# Action priorities per hotness label, in the order of the stock health bands.
PRIORITIES = {
    HOT: (1, 2, 9, 9),
    NORMAL: (10, 10, 6, 5),
    SLOW: (7, 7, 4, 3),
    DEAD: (8, 8, 8, 8),
}

# Recommended action for each priority.
ACTIONS = {
    1: "马上下单，把存量提高一半",
    2: "提前下单，把存量提高两成",
    3: "降价甩卖，尽快腾出库位",
    4: "逐步压低存量",
    5: "先卖完现货，期间不再采购",
    6: "把下一次采购往后推",
    7: "不采购，继续看销量",
    8: "停购，并评估是否退出",
    9: "卖得好且货够用，无需调整",
    10: "照常采购",
}
URGENT_PRIORITIES = (1, 3)


def classify_hotness_by_quartiles(items: DataFrame) -> DataFrame:
    """Add ``hotness`` by comparing units sold and order count to their quartiles over all items."""
    items = materialize(items)
    qty_quartiles, order_quartiles = quartiles(items, ["total_qty", "order_count"])
    total_qty = F.col("total_qty")
    hotness = first_match(
        (
            (total_qty >= F.lit(qty_quartiles.upper))
            & (F.col("order_count") >= F.lit(order_quartiles.upper)),
            HOT,
        ),
        (total_qty >= F.lit(qty_quartiles.median), NORMAL),
        (2 * total_qty < F.lit(qty_quartiles.median), SLOW),
        otherwise=DEAD,
    )
    return items.withColumn("hotness", hotness)


def plan_adjustments(
    classified_items: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Add forecast, restock quantity, stock health and action to items labelled with ``hotness``.

    ``history_days`` is the period over which ``total_qty`` was sold.
    """
    forecast_numerator = F.col("total_qty").cast("double") * FORECAST_DAYS
    safety_stock = forecast_numerator * SAFETY_FACTOR / history_days
    priority_by_hotness = {
        hotness: Bands(STOCK_HEALTH_BANDS.edges, priorities).label("turnover_days")
        for hotness, priorities in PRIORITIES.items()
    }
    item_metrics = classified_items.withColumns(
        {
            "forecast_qty": forecast_numerator / history_days,
            "safety_stock": safety_stock,
            "restock_qty": clip_lower(safety_stock - F.col("stock"), 0.0),
            "turnover_days": _turnover_days(history_days),
        }
    )
    return (
        item_metrics.withColumn("health", STOCK_HEALTH_BANDS.label("turnover_days"))
        .withColumn("action_priority", map_values("hotness", priority_by_hotness))
        .withColumn(
            "is_urgent", flag(F.col("action_priority").isin(*URGENT_PRIORITIES))
        )
        .withColumn("action", map_values("action_priority", ACTIONS))
    )


def plan_categories(plan: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Aggregate an item plan by category and assign a strategy based on hotness and turnover."""
    hotness_labels = {"hot": HOT, "normal": NORMAL, "slow": SLOW, "dead": DEAD}
    categories = plan.groupBy("category").agg(
        row_count("products"),
        *sum_columns("stock", "total_qty", "forecast_qty", "restock_qty"),
        *[
            F.count_if(F.col("hotness") == label).alias(f"{prefix}_products")
            for prefix, label in hotness_labels.items()
        ],
    )
    has_hot = F.col("hot_products") > 0
    has_dead = F.col("dead_products") > 0
    turnover_days = _turnover_days(history_days)
    # Strategies, in order: priority restock, clearance, increase stock, reduce stock, no change.
    strategy = first_match(
        (has_hot & (turnover_days < 30), "重点补货"),
        (has_dead & (turnover_days > 180), "品类清仓"),
        (has_hot, "增加备货"),
        (has_dead, "减少备货"),
        otherwise="维持现状",
    )
    return categories.withColumns(
        {"turnover_days": turnover_days, "strategy": strategy}
    )


def _turnover_days(history_days: int) -> Column:
    """Compute stock / (daily sales + 1) in one division to avoid rounding errors at band edges."""
    return safe_divide(
        F.col("stock").cast("double") * history_days, F.col("total_qty") + history_days
    )


def inventory_adjustment_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hotness: Collection[str] | None = None,
    health: Collection[str] | None = None,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Classify items by hotness and stock health, and export the actions sorted by priority.

    Filters apply after classification, so every item is compared against the full inventory.
    """
    out = Output(spark, out_dir)
    plan = filter_by_values(
        _load_adjustment_plan(spark, data_dir),
        hotness=hotness,
        health=health,
        category=categories,
    )
    action_counts = label_counts(plan, ["hotness", "health", "action"], "items")
    run_concurrently(
        spark,
        lambda: out.csv(
            "inventory_adjustment_plan", plan.orderBy("action_priority", "product_id")
        ),
        lambda: out.report("items_per_action", action_counts),
    )
    return format_output(
        plan,
        """product_id hotness forecast_qty safety_stock restock_qty turnover_days health
        action_priority is_urgent""",
    )


def inventory_category_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inventory plan by category and assign each a stocking strategy."""
    return plan_categories(_load_adjustment_plan(spark, data_dir))


def top_demand_forecasts(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top items by 30-day demand forecast, with their recommended actions."""
    top_items = top_n(
        _load_adjustment_plan(spark, data_dir),
        count,
        [F.desc("total_qty"), "product_id"],
        "demand_rank",
    )
    return format_output(
        top_items,
        "demand_rank product_id product_name hotness stock forecast_qty restock_qty action",
    )


def _load_adjustment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_items(spark, data_dir).select(INVENTORY_COLUMNS)
    return plan_adjustments(classify_hotness_by_quartiles(items))
