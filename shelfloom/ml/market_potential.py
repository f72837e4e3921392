"""Forecast monthly sales per market and rank untapped markets for expansion."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    distinct_counts,
    mean,
    safe_divide,
    row_count,
    sum_columns,
)
from shelfloom.functions.bands import Bands
from shelfloom.ml.store import SavedModels
from shelfloom.ml.task import REGRESSION, Task
from shelfloom.ml.training import train
from shelfloom.operators.joins import build_matrix_grid, global_aggregate
from shelfloom.operators.ordering import top_n
from shelfloom.operators.quantiles import quartiles
from shelfloom.operators.summaries import filter_by_range, filter_by_values
from shelfloom.plans.regions import markets
from shelfloom.plans.regions.markets import MARKET_KEYS
from shelfloom.sources.csv_files import read_export
from shelfloom.sources.output import Output, collect_metrics
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

# Features must also be available for markets with no sales history.
MARKET_POTENTIAL = Task(
    name="market_potential",
    kind=REGRESSION,
    keys=[*MARKET_KEYS, "month_no"],
    target="amount",
    features="""
        month_no is_peak_season is_promo_season match_score
        province_qty province_amount province_customers province_orders province_products
        province_categories province_activity province_penetration
        category_qty category_amount category_provinces category_avg_list_price category_heat
        category_penetration
    """.split(),
    candidates=["forest", "boosted"],
    best_by="r2",
    log_target=True,
)

# Labels for market status (has sales, or forecast only) and potential (from "give up" to "high").
COVERED = "已覆盖"
FORECAST_ONLY = "空白-预测"
POTENTIALS = ("建议放弃", "低潜力", "中潜力", "高潜力")

FORECAST_MONTH = 6
OPENING_COST = 5000
MARKETS_PER_TEAM = 3
MIN_MAPPED_MARKETS = 5

BLANK_MARKETS = "blank_market_forecasts"
SCAN_SCHEMA = """
    province string, category string, status string, history_amount double, history_qty double,
    forecast_amount double, forecast_qty double, potential string"""


def forecast_markets(
    monthly_totals: DataFrame,
    provinces: DataFrame,
    categories: DataFrame,
    models: SavedModels,
    month_no: int = FORECAST_MONTH,
) -> DataFrame:
    """Forecast each market's monthly sales as its historical mean, falling back to the model."""
    history = monthly_totals.groupBy(MARKET_KEYS).agg(
        mean("amount").alias("history_amount"), mean("qty").alias("history_qty")
    )
    grid = build_matrix_grid(
        provinces.select("province"), categories.select("category"), "category"
    )
    market_stats = markets.with_market_stats(grid, provinces, categories)
    features = markets.with_season_flags(
        market_stats.withColumn("month_no", F.lit(month_no))
    )
    estimated_qty = safe_divide("estimate", F.col("category_avg_list_price") + 1)
    status = F.when(F.col("history_amount").isNull(), FORECAST_ONLY).otherwise(COVERED)
    return (
        models.score(features, "estimate")
        .join(history, MARKET_KEYS, "left")
        .select(
            *MARKET_KEYS,
            status.alias("status"),
            "history_amount",
            "history_qty",
            F.coalesce("history_amount", "estimate").alias("forecast_amount"),
            F.coalesce("history_qty", estimated_qty).alias("forecast_qty"),
        )
    )


def grade_potential(forecasts: DataFrame) -> DataFrame:
    """Add a ``potential`` grade based on each market's forecast quartile across all markets."""
    forecasts = materialize(forecasts)
    (amount_quartiles,) = quartiles(forecasts, ["forecast_amount"])
    grades = Bands(amount_quartiles.cuts, POTENTIALS, upper_included=False)
    return forecasts.withColumn("potential", grades.label("forecast_amount"))


def shortlist_markets(candidates: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top markets by forecast, with ROI and the team count needed for all candidates."""
    num_teams = global_aggregate(
        candidates, clip_lower(F.floor(row_count("markets") / MARKETS_PER_TEAM), 1)
    )
    return top_n(
        candidates, limit, [F.desc("forecast_amount"), *MARKET_KEYS], "market_rank"
    ).select(
        "market_rank",
        *MARKET_KEYS,
        "forecast_amount",
        (F.col("forecast_amount") / OPENING_COST).alias("roi"),
        num_teams.cast("int").alias("teams"),
    )


def build_heatmap(
    candidates: DataFrame, provinces: int = 8, categories: int = 6
) -> DataFrame:
    """Build a forecast grid of the top provinces by top categories, filling missing cells with 0.

    Returns no rows if there are fewer than ``MIN_MAPPED_MARKETS`` candidate markets.
    """

    def top_by_forecast(dimension: str, limit: int) -> DataFrame:
        totals = candidates.groupBy(dimension).agg(
            F.sum("forecast_amount").alias(f"{dimension}_total")
        )
        return top_n(
            totals,
            limit,
            [F.desc(f"{dimension}_total"), dimension],
            f"{dimension}_rank",
        )

    top_categories = global_aggregate(
        top_by_forecast("category", categories), F.collect_list(F.struct("*"))
    )
    return (
        top_by_forecast("province", provinces)
        .filter(
            global_aggregate(candidates, row_count("markets")) >= MIN_MAPPED_MARKETS
        )
        .withColumn("columns", top_categories)
        .select("*", F.inline("columns"))
        .join(candidates, MARKET_KEYS, "left")
        .fillna({"forecast_amount": 0.0})
        .select(
            *MARKET_KEYS,
            *"province_rank category_rank forecast_amount potential".split(),
            *"province_total category_total".split(),
        )
    )


def summarize_coverage(dated_lines: DataFrame) -> DataFrame:
    """Return one row with province and dealer counts, total sales and mean sales per province."""
    coverage = dated_lines.dropna(subset="province").agg(
        *distinct_counts(provinces="province", customers="customer_id"),
        *sum_columns("amount"),
    )
    return coverage.withColumn(
        "avg_province_amount", safe_divide("amount", "provinces")
    )


def market_potential_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month_no: int = FORECAST_MONTH,
    **budget: int,
) -> DataFrame:
    """Estimate monthly sales for every province and category, and grade each market's potential."""
    out = Output(spark, out_dir)
    lines = markets.read_market_lines(spark, data_dir)
    monthly_totals = markets.monthly_market_totals(lines)
    provinces = out.table(
        "province_market_stats", markets.describe_provinces(lines, monthly_totals)
    )
    categories = out.table(
        "category_market_stats", markets.describe_categories(monthly_totals)
    )
    examples = markets.build_monthly_features(monthly_totals, provinces, categories)
    models = train(MARKET_POTENTIAL, examples, out, **budget).models
    scan = grade_potential(
        forecast_markets(monthly_totals, provinces, categories, models, month_no)
    )
    out.csv("market_potential", scan)
    forecasts = scan.withColumnRenamed("forecast_amount", "amount")
    out.report("potential_heat_map", markets.pivot_top_markets(forecasts))
    untapped = scan.filter(F.col("status") == FORECAST_ONLY)
    out.csv(BLANK_MARKETS, untapped.orderBy(F.desc("forecast_amount"), *MARKET_KEYS))
    return scan


def expansion_shortlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scan_dir: str | None = None,
    potentials: Collection[str] | None = POTENTIALS[-1:],
    provinces: Collection[str] | None = None,
    min_forecast: float | None = None,
) -> DataFrame:
    """Shortlist the top ten untapped markets for the field teams, with their expected ROI.

    Reads the results of a previous scan from ``scan_dir``, or runs a new scan if it is not set.
    """
    out = Output(spark, out_dir)
    candidates = _blank_markets(
        data_dir, out, scan_dir, potentials, provinces, min_forecast
    )
    return shortlist_markets(
        out.export(
            "expansion_markets", candidates, F.desc("forecast_amount"), *MARKET_KEYS
        )
    )


def blank_market_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scan_dir: str | None = None,
    potentials: Collection[str] | None = POTENTIALS[-2:],
    provinces: Collection[str] | None = None,
    min_forecast: float | None = None,
) -> DataFrame:
    """Build a heatmap of selected untapped markets, and report their totals and current coverage.

    Reads the results of a previous scan from ``scan_dir``, or runs a new scan if it is not set.
    """
    out = Output(spark, out_dir)
    candidates = _blank_markets(
        data_dir, out, scan_dir, potentials, provinces, min_forecast
    )
    candidates = materialize(candidates)
    aggs = [row_count("markets"), *sum_columns("forecast_amount")]
    out.report(
        "blank_markets_per_potential", candidates.groupBy("potential").agg(*aggs)
    )
    out.figures("chosen_blank_markets", collect_metrics(candidates.agg(*aggs)))
    out.figures(
        "present_coverage",
        collect_metrics(summarize_coverage(Tables(spark, data_dir).dated_lines())),
    )
    return build_heatmap(candidates)


def _blank_markets(
    data_dir: str,
    out: Output,
    scan_dir: str | None,
    potentials: Collection[str] | None,
    provinces: Collection[str] | None,
    min_forecast: float | None,
) -> DataFrame:
    if scan_dir is None:
        market_potential_scan(out.spark, data_dir, out.folder)
    untapped = read_export(
        out.spark, f"{scan_dir or out.folder}/{BLANK_MARKETS}.csv", SCAN_SCHEMA
    )
    filtered = filter_by_values(untapped, potential=potentials, province=provinces)
    return filter_by_range(filtered, "forecast_amount", min_forecast)
