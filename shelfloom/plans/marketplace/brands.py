"""Brand comparison. Each shop is treated as a brand, and snapshots are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    safe_divide_money,
    fill_null,
    safe_divide,
    divide_if_positive,
    row_count,
    sum_or_zero,
)
from shelfloom.functions.bands import PRICE_BANDS, Bands
from shelfloom.functions.display import HUNDRED_MILLION, TEN_THOUSAND, in_units
from shelfloom.labels import UNBRANDED
from shelfloom.operators.joins import with_global_aggregates
from shelfloom.operators.ordering import top_n
from shelfloom.plans.preparation.features import HIT_SALES
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

# Maps each of the six brand profile axes to the metric it normalizes.
PROFILE_AXES = {
    "price_score": "avg_price",
    "gmv_score": "gmv",
    "range_score": "snapshots",
    "hit_score": "hit_rate",
    "comment_score": "comment_rate",
    "band_score": "price_bands",
}

# Use a bitmask with one bit per price band to count a shop's bands without a distinct aggregate.
_PRICE_BAND_BITS = Bands(
    PRICE_BANDS.edges, tuple(1 << n for n in range(len(PRICE_BANDS.labels)))
)


def brand_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshot count, price, sales, GMV, comments, hits and price bands by shop."""
    shop_totals = snapshots.groupBy(fill_null("shop", UNBRANDED).alias("shop")).agg(
        row_count("snapshots"),
        sum_or_zero("price").alias("price_sum"),
        sum_or_zero("sale_count").alias("total_sales"),
        sum_or_zero(F.col("price") * F.col("sale_count")).alias("gmv"),
        sum_or_zero("comment_count").alias("comments"),
        F.count_if(F.col("sale_count") > HIT_SALES).alias("hits"),
        F.bit_count(F.bit_or(_PRICE_BAND_BITS.label("price"))).alias("price_bands"),
    )
    return shop_totals.withColumns(
        {
            "avg_price": safe_divide_money("price_sum", "snapshots"),
            "comment_rate": safe_divide("comments", clip_lower("total_sales", 1)),
            "hit_rate": safe_divide("hits", "snapshots"),
        }
    )


def index_against_market(brands: DataFrame) -> DataFrame:
    """Build the brand scorecard, indexing mean price and sales to a market baseline of 100."""
    with_market_averages = with_global_aggregates(
        materialize(brands),
        market_price=safe_divide(F.sum("price_sum"), F.sum("snapshots")),
        market_sales=safe_divide(F.sum("total_sales"), F.sum("snapshots")),
    )
    brand_avg_sales = safe_divide("total_sales", "snapshots")
    return with_market_averages.select(
        *"shop snapshots avg_price total_sales gmv comment_rate hit_rate price_bands".split(),
        (100 * F.col("avg_price") / clip_lower("market_price", 1)).alias(
            "premium_index"
        ),
        (100 * brand_avg_sales / clip_lower("market_sales", 1)).alias(
            "efficiency_index"
        ),
    )


def profile_top_brands(
    brands: DataFrame, rank_by: str = "gmv", count: int = 15
) -> DataFrame:
    """Return the top brands, scoring each metric as a percentage of its maximum over all brands."""
    max_aggs = {f"best_{metric}": F.max(metric) for metric in PROFILE_AXES.values()}
    rank_col = f"{rank_by}_rank"
    top_brands = top_n(
        with_global_aggregates(materialize(brands), **max_aggs),
        count,
        [F.desc(rank_by), "shop"],
        rank_col,
    )
    score_cols = [
        (100 * divide_if_positive(metric, f"best_{metric}")).alias(axis)
        for axis, metric in PROFILE_AXES.items()
    ]
    return top_brands.select("shop", rank_col, rank_by, *score_cols)


def brand_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare brands by GMV, average price, comment rate, hit rate and price-band coverage."""
    scorecard = index_against_market(brand_totals(Tables(spark, data_dir).snapshots()))
    display_cols = {
        "gmv_100m": in_units("gmv", HUNDRED_MILLION),
        "sales_10k": in_units("total_sales", TEN_THOUSAND),
    }
    Output(spark, out_dir).csv("brand_scorecard", scorecard.withColumns(display_cols))
    return format_output(scorecard)


def top_brand_profiles(
    spark: SparkSession, data_dir: str, rank_by: str = "gmv", count: int = 15
) -> DataFrame:
    """Score the top brands on six axes for a radar chart."""
    brands = brand_totals(Tables(spark, data_dir).snapshots())
    return format_output(profile_top_brands(brands, rank_by, count))
