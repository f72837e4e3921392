"""Inventory table and price list, built from wholesale products and best-selling listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    flag,
    mean,
    fill_null,
    row_count,
    sum_or_zero,
)
from shelfloom.functions.keywords import contains_any, keyword_category
from shelfloom.operators.dedup import first_per_key
from shelfloom.operators.joins import join_lookup
from shelfloom.operators.ordering import with_row_number
from shelfloom.operators.summaries import label_counts
from shelfloom.plans.preparation import cleaning
from shelfloom.plans.preparation.datasets import read_prepared
from shelfloom.plans.preparation.features import LISTING_CATEGORIES
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables

WHOLESALE, ONLINE = "wholesale", "online"
WHOLESALE_ID_PATTERN = r"\AX\d+\z"
ONLINE_ID_PREFIX = "TB-"
STOCKED_LISTINGS = 30
MAX_NAME_LENGTH = 50

# Product name keywords that identify a gift set; the English pattern is case-insensitive.
GIFT_SET_WORDS = ("套装", "礼盒", "组合", "套组", "搭配", "礼包")
GIFT_SET_PATTERN = "(?i)set"

INVENTORY_COLUMNS = """
    product_id channel product_name subcategory category total_qty order_count stock last_restock
""".split()
PRICE_LIST_COLUMNS = """
    product_id product_name subcategory category price stock total_qty is_bundle list_position
""".split()
_PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "subcategory",
    "category",
    "list_price",
]


def wholesale_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate cleaned lines by product and join to catalog products with a valid wholesale ID."""
    product_sales = lines.groupBy("product_id").agg(
        sum_or_zero("qty").alias("total_qty"),
        row_count("order_count"),
        F.max("order_date").alias("last_sold"),
    )
    valid_products = products.filter(F.col("product_id").rlike(WHOLESALE_ID_PATTERN))
    return (
        product_sales.join(valid_products, "product_id")
        .withColumnRenamed("list_price", "price")
        .withColumn("channel", F.lit(WHOLESALE))
    )


def online_items(listings: DataFrame, count: int = STOCKED_LISTINGS) -> DataFrame:
    """Return the best-selling cleaned listings, using the row from each one's top-selling shop.

    The top IDs are selected first, so titles and prices are shuffled for only ``count`` listings.
    """
    top_ids = _top_selling_offers(listings, count).select(
        F.col("listing_id").alias("leader_id")
    )
    join_condition = F.col("listing_id").eqNullSafe(F.col("leader_id"))
    top_listings = listings.join(F.broadcast(top_ids), join_condition, "semi")
    category = keyword_category("title", LISTING_CATEGORIES)
    return _top_selling_offers(top_listings, count).select(
        F.concat(F.lit(ONLINE_ID_PREFIX), "listing_id").alias("product_id"),
        F.lit(ONLINE).alias("channel"),
        F.substring("title", 1, MAX_NAME_LENGTH).alias("product_name"),
        category.alias("subcategory"),
        category.alias("category"),
        F.col("sale_count").alias("total_qty"),
        F.lit(0).alias("order_count"),
        "price",
    )


def _top_selling_offers(listings: DataFrame, count: int) -> DataFrame:
    sort_key = F.struct(-F.col("sale_count"), ROW_NO)
    offers = first_per_key(listings, ["listing_id"], sort_key)
    return offers.orderBy(F.desc("sale_count"), ROW_NO).limit(count)


def with_stock(
    wholesale: DataFrame, online: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Union both channels and join stock counts; ``is_counted`` distinguishes 0 from missing."""
    items = wholesale.unionByName(online, allowMissingColumns=True)
    return join_lookup(items, stock_counts, ["product_id"]).withColumns(
        {"is_counted": F.col("stock").isNotNull(), "stock": fill_null("stock", 0)}
    )


def read_items(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Load inventory items from the raw sheets, or from the CSV exports in ``prepared_dir``."""
    tables = Tables(spark, data_dir)
    if prepared_dir:
        lines = read_prepared(spark, prepared_dir, "channel_line_features")
        listings = read_prepared(spark, prepared_dir, "listing_features")
        products = lines.select(_PRODUCT_COLUMNS).dropna(subset="category").distinct()
    else:
        lines = cleaning.cleaned_lines_by_order(tables.dated_lines())
        listings = cleaning.cleaned_listings(tables.snapshots())
        products = cleaning.cleaned_products(tables.catalog())
    return with_stock(
        wholesale_items(lines, products), online_items(listings), tables.counted_stock()
    )


def as_price_list(items: DataFrame) -> DataFrame:
    """Round prices, impute missing stock from sales, and number items in natural ID order."""
    is_online = F.col("channel") == ONLINE
    estimated_stock = F.when(
        is_online, clip_lower(F.expr("total_qty div 60"), 3)
    ).otherwise(F.expr("total_qty div 30"))
    name = F.col("product_name")
    is_gift_set = contains_any(name, GIFT_SET_WORDS) | name.rlike(GIFT_SET_PATTERN)
    price_list = items.withColumns(
        {
            "price": F.bround("price", 2),
            "stock": F.when(F.col("is_counted"), F.col("stock")).otherwise(
                estimated_stock
            ),
            "is_bundle": flag(is_online & is_gift_set),
        }
    )
    # Strip leading zeros, then sort by length and text to get numeric order for IDs of any length.
    digits = F.when(~is_online, F.regexp_replace("product_id", r"\AX0*", ""))
    natural_order = [is_online, F.length(digits), digits, "product_id"]
    return with_row_number(price_list, natural_order, "list_position")


def summarize_price_list(price_list: DataFrame) -> DataFrame:
    """Return one row with item and gift set counts, and min, max and mean of positive prices."""
    positive_price = F.when(F.col("price") > 0, F.col("price"))
    return price_list.agg(
        row_count("items"),
        *[
            F.count_if(F.col("channel") == channel).alias(channel)
            for channel in (WHOLESALE, ONLINE)
        ],
        sum_or_zero("is_bundle").alias("bundles"),
        F.min(positive_price).alias("min_price"),
        F.max(positive_price).alias("max_price"),
        mean(positive_price).alias("avg_price"),
    )


def inventory_table_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build the inventory table from products sold, best-selling listings and warehouse counts.

    If ``prepared_dir`` is set, lines and listings are read from the preparation job's exports.
    """
    items = read_items(spark, data_dir, prepared_dir).select(INVENTORY_COLUMNS)
    return Output(spark, out_dir).export("inventory", items)


def price_list_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build the price list of all stocked items, with price, stock and a gift-set flag.

    If ``prepared_dir`` is set, lines and listings are read from the preparation job's exports.
    """
    out = Output(spark, out_dir)
    price_list = as_price_list(read_items(spark, data_dir, prepared_dir))
    out.csv(
        "price_list", price_list.select(PRICE_LIST_COLUMNS).orderBy("list_position")
    )
    out.report(
        "price_list_items", label_counts(price_list, ["channel", "category"], "items")
    )
    out.figures("price_list", collect_metrics(summarize_price_list(price_list)))
    return format_output(price_list.select(PRICE_LIST_COLUMNS))
