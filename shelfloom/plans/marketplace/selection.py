"""Snapshot filters and aggregations shared by the marketplace analyses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import mean, sum_or_zero
from shelfloom.operators.summaries import filter_by_range, filter_by_values

Shops = Collection[str] | None
PriceRange = tuple[float | None, float | None]

ANY_PRICE: PriceRange = (0, None)


def filter_snapshots(
    snapshots: DataFrame, shops: Shops = None, price_range: PriceRange = ANY_PRICE
) -> DataFrame:
    """Filter snapshots by shop and inclusive price range."""
    return filter_by_range(
        filter_by_values(snapshots, shop=shops), "price", *price_range
    )


def sales_aggs() -> list[Column]:
    """Return aggregate expressions for units sold, GMV and mean price over snapshots."""
    return [
        sum_or_zero("sale_count").alias("total_sales"),
        sum_or_zero(F.col("price") * F.col("sale_count")).alias("gmv"),
        mean("price").alias("avg_price"),
    ]
