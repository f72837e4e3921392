"""Pairs of subcategories priced as two-item bundles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import fill_null, safe_divide
from shelfloom.functions.bands import Bands
from shelfloom.labels import UNKNOWN_PRODUCT
from shelfloom.operators.dedup import first_per_key
from shelfloom.operators.joins import global_aggregate
from shelfloom.operators.ordering import top_n, with_row_number
from shelfloom.plans.baskets.affinity import PAIR_KEYS, count_pairs
from shelfloom.sources.output import format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables

# Bundle recommendation levels and price multipliers, in order of increasing support.
_SUPPORT_EDGES = (0.01, 0.03)
RECOMMENDATIONS = Bands(
    _SUPPORT_EDGES, ("常规", "推荐", "强烈推荐"), upper_included=False
)
PRICE_RATES = Bands(
    _SUPPORT_EDGES,
    (Decimal("0.75"), Decimal("0.80"), Decimal("0.85")),
    upper_included=False,
)


def price_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name and price each unordered pair using the first catalog product in each subcategory.

    Support is the pair count divided by the number of orders with at least two lines.
    """
    basket_count = global_aggregate(
        pairs.filter(F.col("subcategory_a").isNull()), F.sum("pair_count")
    )
    bundles = pairs.filter(F.col("subcategory_a") < F.col("subcategory_b")).withColumn(
        "support", safe_divide("pair_count", basket_count)
    )
    first_products = first_per_key(catalog, ["subcategory"], ROW_NO).select(
        "subcategory", fill_null("product_name", UNKNOWN_PRODUCT), "list_price"
    )
    for side in "ab":
        product_lookup = first_products.toDF(
            f"subcategory_{side}", f"name_{side}", f"price_{side}"
        )
        bundles = bundles.join(product_lookup, f"subcategory_{side}")
    full_price = F.col("price_a") + F.col("price_b")
    rate = PRICE_RATES.label("support")
    return bundles.select(
        *PAIR_KEYS,
        "pair_count",
        "support",
        F.concat("name_a", F.lit("+"), "name_b", F.lit("组合")).alias("bundle_name"),
        full_price.alias("original_price"),
        rate.alias("rate"),
        F.bround(full_price * rate, 1).alias("bundle_price"),
        RECOMMENDATIONS.label("support").alias("recommendation"),
    )


def bundle_sort_order() -> list[Column | str]:
    """Return the sort keys for ranking bundles: pair count descending, then subcategory names."""
    return [F.desc("pair_count"), *PAIR_KEYS]


def rank_bundles(priced_pairs: DataFrame) -> DataFrame:
    """Add ``pair_rank`` to every priced pair."""
    ranked = with_row_number(priced_pairs, bundle_sort_order(), "pair_rank")
    return ranked.withColumn("pair_rank", F.col("pair_rank").cast("int"))


def top_bundles(priced_pairs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` priced pairs with their ``pair_rank``."""
    return top_n(priced_pairs, count, bundle_sort_order(), "pair_rank")


def read_priced_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subcategory pairs in ``data_dir`` and price them with :func:`price_pairs`."""
    tables = Tables(spark, data_dir)
    lines, catalog = tables.lines(), tables.catalog()
    return price_pairs(count_pairs(lines, catalog), catalog)


def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs of subcategories bought together, and price each as a bundle."""
    return format_output(rank_bundles(read_priced_pairs(spark, data_dir)))
