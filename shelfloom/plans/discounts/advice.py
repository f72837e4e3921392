"""Combined discount and bundle recommendations for merchants."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.bands import Bands
from shelfloom.functions.display import format_percent
from shelfloom.operators.dedup import first_per_key
from shelfloom.plans.baskets.bundles import top_bundles, read_priced_pairs
from shelfloom.plans.discounts.planning import plan_discounts
from shelfloom.plans.discounts.policy import DiscountPolicy
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables

OFFERED_BUNDLES = 20
BUNDLE_UPTAKE = 0.3

# Recommendation text per rate band: clear stock quickly, boost sales, or stay near full price.
DISCOUNT_RECOMMENDATIONS = Bands(
    (80, 90),
    ("较大折扣，快速清库存", "中等折扣，提升销量", "原价或小幅折扣"),
    upper_included=False,
)


def with_best_bundle(
    products: DataFrame, priced_pairs: DataFrame, max_bundles: int = OFFERED_BUNDLES
) -> DataFrame:
    """Join each product to the highest-ranked of the top ``max_bundles`` containing its subcategory."""
    a = F.col("subcategory_a")
    b = F.col("subcategory_b")
    directed_pairs = [
        F.struct(x.alias("subcategory"), y.alias("partner"))
        for x, y in ((a, b), (b, a))
    ]
    saving = F.col("original_price") - F.col("bundle_price")
    offers = top_bundles(priced_pairs, max_bundles).select(
        F.inline(F.array(*directed_pairs)),
        "pair_rank",
        "bundle_name",
        "bundle_price",
        (saving * BUNDLE_UPTAKE).alias("profit_boost"),
    )
    # Broadcast the lookup (at most two rows per offered bundle) to avoid shuffling the products.
    best_bundles = F.broadcast(first_per_key(offers, ["subcategory"], "pair_rank"))
    return products.join(best_bundles, "subcategory", "left").fillna(
        {"profit_boost": 0.0}
    )


def format_recommendations(plan: DataFrame) -> DataFrame:
    """Add recommendation text describing each product's discount, bundle and any stock shortage."""
    units_short = F.ceil("stock_gap")
    strategy = F.concat_ws(
        "; ",
        DISCOUNT_RECOMMENDATIONS.label("rate_pct"),
        F.concat(F.lit("推荐搭配套餐: "), "bundle_name"),
        F.when(units_short > 0, F.format_string("需补货 %d 件", units_short)),
    )
    return plan.withColumns(
        {
            "rate_text": format_percent("rate"),
            "units_short": units_short,
            "strategy": strategy,
        }
    )


def discount_bundle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each uploaded product to the highest-ranked offered bundle containing its subcategory."""
    products = Tables(spark, data_dir).price_uploads()
    return format_output(
        with_best_bundle(products, read_priced_pairs(spark, data_dir)),
        "row_no product_id subcategory pair_rank bundle_name partner bundle_price profit_boost",
    )


def discount_strategy_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **policy: Any
) -> DataFrame:
    """Export one recommendation per uploaded product: its discount, bundle and units to reorder."""
    plan = plan_discounts(
        Tables(spark, data_dir).price_uploads(), DiscountPolicy(**policy)
    )
    sheet = format_output(
        format_recommendations(
            with_best_bundle(plan, read_priced_pairs(spark, data_dir))
        ),
        """row_no product_id product_name hotness rate_text new_price demand revenue profit margin
        units_short bundle_name bundle_price profit_boost strategy""",
    )
    return Output(spark, out_dir).export("discount_strategy_sheet", sheet)
