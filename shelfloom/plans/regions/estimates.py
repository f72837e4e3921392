"""Approximate aggregates for dashboards, using fixed-size sketches to avoid full shuffles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    distinct_counts,
    row_count,
    sum_columns,
    sum_or_zero,
)
from shelfloom.functions.dates import month_start, format_month
from shelfloom.sources.tables import Tables

# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
SKETCH_BITS = 14
# Approximate quartiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

_DISTINCT_ID_COLUMNS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
}


def estimate_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct dealers, orders and products per province, by month and overall (``all``).

    The monthly sketches are merged into the overall one, so the lines are read only once.
    """
    monthly_sketches = lines.groupBy(
        "province", month_start("order_date").alias("month")
    ).agg(
        row_count("line_count"),
        *[
            F.hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
            for name, id_col in _DISTINCT_ID_COLUMNS.items()
        ],
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_ID_COLUMNS
    ]
    return (
        monthly_sketches.dropna(subset="province")
        .withColumn("period", F.explode(F.array(format_month("month"), F.lit("all"))))
        .groupBy("province", "period")
        .agg(*sum_columns("line_count"), *estimates)
    )


def estimate_quartiles(df: DataFrame, *metric_cols: str) -> DataFrame:
    """Return approximate quartiles as three rows per column, omitting columns with no values."""
    quartile_aggs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), [0.25, 0.5, 0.75], RANK_ACCURACY
            ).alias("thresholds"),
        )
        for name in metric_cols
    ]
    return (
        df.agg(F.array(*quartile_aggs).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode("thresholds").alias("place", "threshold"))
        .select(
            "measure",
            (F.col("place") + 1).alias("quartile"),
            "value_count",
            "threshold",
        )
    )


def estimate_score_thresholds(lines: DataFrame) -> DataFrame:
    """Estimate quartiles of line quantity and of the totals per dealer and per product."""
    dealers = lines.groupBy("customer_id").agg(
        sum_or_zero("amount").alias("customer_amount"),
        *distinct_counts(customer_orders="order_id"),
    )
    products = lines.groupBy("product_id").agg(
        sum_or_zero("qty").alias("product_qty"), row_count("product_lines")
    )
    dealers = dealers.dropna(subset="customer_id")
    products = products.dropna(subset="product_id")
    estimates = [
        estimate_quartiles(lines.select(F.col("qty").alias("line_qty")), "line_qty"),
        estimate_quartiles(dealers, "customer_amount", "customer_orders"),
        estimate_quartiles(products, "product_qty", "product_lines"),
    ]
    return reduce(DataFrame.unionByName, estimates)


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct dealers, orders and products per province, by month and overall."""
    return estimate_reach(Tables(spark, data_dir).dated_lines())


def approx_quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartile thresholds used for dealer scores and hotness labels."""
    return estimate_score_thresholds(Tables(spark, data_dir).dated_lines())
