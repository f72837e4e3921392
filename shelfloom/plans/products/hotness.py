"""Product sales profiles: all-time and recent sales metrics, and hotness classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    flag,
    one_if_zero,
    safe_divide,
    row_count,
    sum_or_zero,
)
from shelfloom.functions.bands import Bands, map_values
from shelfloom.operators.joins import global_aggregate
from shelfloom.operators.quantiles import quartiles
from shelfloom.operators.summaries import count_distinct_per_key, label_counts
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables, with_catalog
from shelfloom.workspace import materialize, run_concurrently

# Hotness labels and their stocking recommendations.
HOT = "热销"
NORMAL = "正常"
SLOW = "滞销预警"
DEAD = "呆滞"
STOCKING_ADVICE = {
    HOT: "采购排在最前，分仓存放，保底量上调一半",
    NORMAL: "照现有水平采购即可",
    SLOW: "少进货，借活动把存货卖掉",
    DEAD: "不再经营，腾出库位",
}

RECENT_DAYS = (30, 60, 90)
DORMANT_AFTER_DAYS = 60

PROFILE_COLUMNS = """
    product_id category subcategory line_count total_qty avg_qty total_amount avg_amount
    avg_unit_price first_day last_day orders provinces customers qty_30 qty_60 qty_90 idle_days
    trend score hotness is_dormant
""".split()


def product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate all-time and recent sales by product, as of the latest order date in ``lines``."""
    lines_with_age = lines.withColumn(
        "age", F.datediff(global_aggregate(lines, F.max("order_date")), "order_date")
    )
    recent_qty_aggs = [
        sum_or_zero(F.when(F.col("age") <= days, F.col("qty"))).alias(f"qty_{days}")
        for days in RECENT_DAYS
    ]
    products = lines_with_age.groupBy("product_id").agg(
        row_count("line_count"),
        sum_or_zero("qty").alias("total_qty"),
        sum_or_zero("amount").alias("total_amount"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.min("age").alias("idle_days"),
        *recent_qty_aggs,
    )
    distinct_cols = {
        "orders": "order_id",
        "provinces": "province",
        "customers": "customer_id",
    }
    distinct_counts_df = count_distinct_per_key(
        lines.dropna(subset="product_id"), "product_id", **distinct_cols
    )
    return products.join(distinct_counts_df, "product_id").withColumns(
        {
            "avg_qty": safe_divide("total_qty", "line_count"),
            "avg_amount": safe_divide("total_amount", "line_count"),
            "avg_unit_price": safe_divide("total_amount", one_if_zero("total_qty")),
            "trend": safe_divide("qty_30", one_if_zero("qty_90")),
            "is_dormant": flag(F.col("idle_days") > DORMANT_AFTER_DAYS),
        }
    )


def label_hotness(products: DataFrame) -> DataFrame:
    """Add ``score`` and ``hotness`` based on the quartiles of units sold and line count."""
    products = materialize(products)
    qty_quartiles, line_quartiles = quartiles(products, ["total_qty", "line_count"])
    qty_score = Bands(qty_quartiles.cuts, (-1, 0, 1, 2), upper_included=False).label(
        "total_qty"
    )
    line_score = Bands(line_quartiles.cuts, (0, 0, 1, 2), upper_included=False).label(
        "line_count"
    )
    hotness = Bands((1, 3), (SLOW, NORMAL, HOT), upper_included=False).label("score")
    return products.withColumn("score", qty_score + line_score).withColumn(
        "hotness", hotness
    )


def profile_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a sales profile for each product in ``lines``, with hotness and catalog categories."""
    classified_products = label_hotness(product_totals(lines))
    return with_catalog(classified_products, catalog, "category", "subcategory").select(
        PROFILE_COLUMNS
    )


def product_hotness_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each product's sales and label it hot, normal or slow relative to other products."""
    tables = Tables(spark, data_dir)
    out = Output(spark, out_dir)
    profiles = profile_products(tables.dated_lines(), tables.catalog())
    hotness_counts = label_counts(profiles, "hotness", "products")
    advice = map_values("hotness", STOCKING_ADVICE)
    run_concurrently(
        spark,
        lambda: out.csv("product_hotness_profile", profiles),
        lambda: out.report(
            "products_per_hotness", hotness_counts.withColumn("advice", advice)
        ),
    )
    return format_output(profiles)
