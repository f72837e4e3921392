"""Market size, match scores and coverage gaps, where a market is a (province, category) pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    distinct_counts,
    safe_divide,
    row_count,
    sum_columns,
    sum_or_zero,
)
from shelfloom.functions.dates import is_peak_month, is_promo_month
from shelfloom.operators.joins import build_matrix_grid, global_aggregate
from shelfloom.operators.ordering import top_n
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables, with_catalog
from shelfloom.workspace import materialize

MARKET_KEYS = ["province", "category"]


def market_lines(dated_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep lines with a province and positive quantity and amount; add category and list price."""
    is_sale = (F.col("qty") > 0) & (F.col("amount") > 0) & F.col("province").isNotNull()
    return with_catalog(dated_lines.filter(is_sale), catalog, "category", "list_price")


def market_totals(lines: DataFrame) -> DataFrame:
    """Aggregate totals per market, materialized because several metrics roll up from them.

    Lines for unknown products are kept under a null category.
    """
    return materialize(lines.groupBy(MARKET_KEYS).agg(*_additive_aggs()))


def monthly_market_totals(lines: DataFrame) -> DataFrame:
    """Like :func:`market_totals`, but per month of year, with distinct order and dealer counts."""
    distinct_aggs = distinct_counts(orders="order_id", customers="customer_id")
    month_no = F.month("order_date").alias("month_no")
    return materialize(
        lines.groupBy(*MARKET_KEYS, month_no).agg(*_additive_aggs(), *distinct_aggs)
    )


def _additive_aggs() -> list[Column]:
    return [row_count("lines"), *sum_columns("qty", "amount", "list_price")]


def describe_provinces(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each province's volume, sales relative to the top province and category coverage."""
    counts = lines.groupBy("province").agg(
        *distinct_counts(
            customers="customer_id", orders="order_id", products="product_id"
        )
    )
    volume = markets.groupBy("province").agg(
        *sum_columns("qty", "amount"), *distinct_counts(categories="category")
    )
    return volume.join(counts, "province").select(
        *"province qty amount customers orders products categories".split(),
        safe_divide("amount", global_aggregate(volume, F.max("amount"))).alias(
            "activity"
        ),
        safe_divide(
            "categories", global_aggregate(markets, F.count_distinct("category"))
        ).alias("penetration"),
    )


def describe_categories(markets: DataFrame) -> DataFrame:
    """Compute each category's volume, sales relative to the top category and province coverage."""
    categories = (
        markets.dropna(subset="category")
        .groupBy("category")
        .agg(
            *sum_columns("qty", "amount"),
            *distinct_counts(provinces="province"),
            safe_divide(F.sum("list_price"), F.sum("lines")).alias("avg_list_price"),
        )
    )
    return categories.withColumns(
        {
            "heat": safe_divide(
                "amount", global_aggregate(categories, F.max("amount"))
            ),
            "penetration": safe_divide(
                "provinces", global_aggregate(markets, F.count_distinct("province"))
            ),
        }
    )


def with_market_stats(
    df: DataFrame, provinces: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join province and category stats, prefixed with their join key, and add ``match_score``."""
    for key, stats in (("province", provinces), ("category", categories)):
        renames = {name: f"{key}_{name}" for name in stats.columns if name != key}
        df = df.join(stats.withColumnsRenamed(renames), key)
    match_score = F.col("province_penetration") * F.col("category_penetration")
    return df.withColumn("match_score", match_score)


def with_season_flags(df: DataFrame) -> DataFrame:
    """Add peak and promo season flags derived from ``month_no``."""
    return df.withColumns(
        {
            "is_peak_season": is_peak_month("month_no"),
            "is_promo_season": is_promo_month("month_no"),
        }
    )


def build_monthly_features(
    monthly_totals: DataFrame, provinces: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build model features per market and month, excluding markets with a null category."""
    avg_list_price = safe_divide("list_price", "lines")
    buying_power = F.col("province_amount").cast("double") * F.col("province_orders")
    return with_season_flags(
        with_market_stats(monthly_totals, provinces, categories)
    ).withColumns(
        {
            "avg_list_price": avg_list_price,
            "price_match": safe_divide(avg_list_price, buying_power),
            "qty_per_customer": safe_divide("qty", clip_lower("customers", 1)),
        }
    )


def find_untapped_markets(markets: DataFrame) -> DataFrame:
    """Return the combinations of active provinces and active categories that have no sales."""
    provinces = markets.groupBy("province").agg(
        sum_or_zero("amount").alias("province_amount")
    )
    categories = markets.groupBy("category").agg(
        sum_or_zero("amount").alias("category_amount")
    )
    all_pairs = build_matrix_grid(
        provinces, categories.dropna(subset="category"), "category"
    )
    return all_pairs.join(markets.select(MARKET_KEYS), MARKET_KEYS, "left_anti")


def pivot_top_markets(
    markets: DataFrame, num_provinces: int = 8, num_categories: int = 6
) -> DataFrame:
    """Pivot ``amount`` into one row per top province and one column per top category."""
    by_category = markets.groupBy("category").agg(*sum_columns("amount"))
    top_categories = by_category.orderBy(F.desc("amount"), "category").take(
        num_categories
    )
    names = [row.category for row in top_categories]

    amounts = [
        sum_or_zero(F.when(F.col("category") == name, F.col("amount")))
        for name in names
    ]
    amounts += [F.lit(None).cast("double")] * (num_categories - len(names))
    columns = [f"amount_{rank}" for rank in range(1, num_categories + 1)]
    by_province = markets.groupBy("province").agg(
        *sum_columns("amount"),
        *[amount.alias(name) for amount, name in zip(amounts, columns)],
    )
    return top_n(
        by_province, num_provinces, [F.desc("amount"), "province"], "province_rank"
    ).select(
        "province",
        "province_rank",
        F.lit(",".join(names)).alias("categories"),
        *columns,
    )


def province_market_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each province's wholesale volume, activity and category penetration."""
    lines = read_market_lines(spark, data_dir)
    provinces = describe_provinces(lines, market_totals(lines))
    return format_output(
        Output(spark, out_dir).table("province_market_stats", provinces)
    )


def category_market_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each category's wholesale volume, relative sales and province penetration."""
    categories = describe_categories(market_totals(read_market_lines(spark, data_dir)))
    return format_output(
        Output(spark, out_dir).table("category_market_stats", categories)
    )


def market_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for the market-potential model."""
    lines = read_market_lines(spark, data_dir)
    monthly_totals = monthly_market_totals(lines)
    return format_output(
        build_monthly_features(
            monthly_totals,
            describe_provinces(lines, monthly_totals),
            describe_categories(monthly_totals),
        ),
        """province category month_no qty amount orders customers avg_list_price match_score
        price_match qty_per_customer is_peak_season is_promo_season""",
    )


def blank_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (province, category) pairs with no sales history."""
    return format_output(
        find_untapped_markets(market_totals(read_market_lines(spark, data_dir)))
    )


def province_category_matrix(
    spark: SparkSession, data_dir: str, provinces: int = 8, categories: int = 6
) -> DataFrame:
    """Build a sales heatmap table of the top provinces by the top categories."""
    tables = Tables(spark, data_dir)
    lines = with_catalog(tables.dated_lines(), tables.catalog(), "category")
    markets = materialize(
        lines.groupBy(MARKET_KEYS)
        .agg(*sum_columns("amount"))
        .dropna(subset=MARKET_KEYS)
    )
    return format_output(pivot_top_markets(markets, provinces, categories))


def read_market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source tables in ``data_dir`` and apply :func:`market_lines`."""
    tables = Tables(spark, data_dir)
    return market_lines(tables.dated_lines(), tables.catalog())
