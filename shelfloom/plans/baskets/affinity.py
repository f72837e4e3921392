"""Subcategory co-occurrence within orders. Includes all lines, regardless of date or quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    distinct_counts,
    flag,
    one_if_zero,
    safe_divide,
    sum_columns,
)
from shelfloom.operators.cooccurrence import count_cooccurrences
from shelfloom.operators.joins import build_matrix_grid
from shelfloom.sources.output import format_output
from shelfloom.sources.tables import Tables, with_catalog
from shelfloom.workspace import materialize

PAIR_KEYS = ["subcategory_a", "subcategory_b"]


def count_pairs(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ordered pairs of subcategories that co-occur in an order, with their ``pair_count``.

    The row with null subcategories holds the number of orders with at least two lines.
    """
    enriched = with_catalog(lines, catalog, "subcategory")
    return materialize(
        count_cooccurrences(enriched, basket="order_id", item="subcategory")
    )


def affinity_matrix(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the dense subcategory matrix; ``affinity`` is a cell's smoothed share of its row total."""
    names = materialize(catalog.select("subcategory").dropna().distinct())
    cells = build_matrix_grid(
        names.toDF(PAIR_KEYS[0]), names.toDF(PAIR_KEYS[1]), PAIR_KEYS[1]
    )
    row_total = F.sum("pair_count").over(Window.partitionBy("subcategory_a"))
    return materialize(
        cells.join(pairs, PAIR_KEYS, "left")
        .fillna({"pair_count": 0})
        .withColumn("affinity", safe_divide("pair_count", row_total + 1))
    )


def flag_top_subcategories(matrix: DataFrame, count: int = 12) -> DataFrame:
    """Flag cells where both subcategories are in the top ``count`` by total pairs, for a heat map."""
    totals = matrix.groupBy("subcategory_a").agg(*sum_columns("pair_count"))
    top_rows = totals.orderBy(F.desc("pair_count"), "subcategory_a").take(count)
    top_names = [row.subcategory_a for row in top_rows]
    both_in_top = F.col("subcategory_a").isin(top_names) & F.col("subcategory_b").isin(
        top_names
    )
    return matrix.withColumn(f"in_top_{count}", flag(both_in_top))


def purchases_by_product(lines: DataFrame) -> DataFrame:
    """Aggregate quantity, amount, order count and average unit price per ordered product."""
    totals = lines.groupBy("product_id").agg(
        *sum_columns("qty", "amount"), *distinct_counts(orders="order_id")
    )
    return totals.withColumn(
        "avg_unit_price", safe_divide("amount", one_if_zero("qty"))
    )


def subcategory_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often subcategories are bought together, as a dense, row-normalised matrix."""
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    return flag_top_subcategories(
        affinity_matrix(count_pairs(tables.lines(), catalog), catalog)
    )


def product_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales totals and the average unit price paid for each catalog product with orders."""
    tables = Tables(spark, data_dir)
    products = tables.catalog().select(
        "product_id", "product_name", "subcategory", "category"
    )
    return format_output(
        products.join(purchases_by_product(tables.lines()), "product_id")
    )
