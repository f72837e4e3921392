"""Select the most profitable discount for each product, subject to available stock."""

from __future__ import annotations

from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    clip_lower,
    first_match,
    flag,
    fill_null,
    safe_divide,
    divide_if_positive,
    row_count,
    sum_columns,
    sum_or_zero,
)
from shelfloom.functions.bands import Bands
from shelfloom.operators.ordering import top_n
from shelfloom.operators.summaries import label_counts
from shelfloom.plans.discounts.policy import DiscountPolicy
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

DAYS_PER_YEAR = 365
DEFAULT_YEARLY_UNITS = 1000
FALLBACK_DAILY_UNITS = 10
FULL_PRICE_SELL_THROUGH = 0.5

# Dead stock, normal, fast-moving and bestseller, by whole units sold to date.
SALES_CLASSES = Bands((4_999, 19_999, 50_000), ("呆滞", "正常", "热销", "爆款"))


def with_best_rate(products: DataFrame, policy: DiscountPolicy) -> DataFrame:
    """Add ``best_pct``: the most profitable rate with enough stock, else the one with least shortage.

    When stock covers demand, profit is proportional to price times a factor that depends only on
    the rate. Rates are ranked on the driver and each row takes its first feasible one, with no shuffle.
    """
    fallback_rate = min(policy.rates, key=policy.uplift)
    quantities = {
        "base_365": _base_demand(policy),
        "available_365": _available_stock(policy),
    }
    base, available = map(F.col, quantities)
    stock_checks = {
        f"covers_{r}": base * F.lit(policy.uplift(r)) <= available for r in policy.rates
    }

    def select_rate(price_sign: int) -> Column:
        ranked = sorted(
            policy.rates, key=lambda rate: -price_sign * policy.profit_factor(rate)
        )
        return first_match(
            *[(F.col(f"covers_{r}"), r) for r in ranked], otherwise=fallback_rate
        )

    price = F.col("price")
    best_rate = first_match(
        (price > 0, select_rate(1)),
        (price < 0, select_rate(-1)),
        otherwise=select_rate(0),
    )
    checked = products.withColumns(quantities).withColumns(stock_checks)
    return checked.withColumn("best_pct", best_rate).drop(*stock_checks)


def with_projected_outcome(offers: DataFrame, policy: DiscountPolicy) -> DataFrame:
    """Add demand, shortage, revenue and profit at ``rate_pct`` to the output of ``with_best_rate``."""
    base, demand, available = map(F.col, ("base_365", "demand_365", "available_365"))
    price = F.col("price").cast("double")
    rate = F.col("rate")
    revenue = F.col("revenue")
    uplifts = F.lit([policy.uplift(pct) for pct in policy.rates])
    rate_index = ((F.col("rate_pct") - policy.lowest_rate) / policy.rate_step).cast(
        "int"
    )
    projected = offers.withColumns(
        {
            "rate": F.col("rate_pct") / 100,
            "demand_365": base * F.get(uplifts, rate_index),
        }
    ).withColumns(
        {
            "new_price": price * rate,
            "demand": _to_units(demand),
            "stock_gap": clip_lower(_to_units(demand - available), 0.0),
            "revenue": _to_units(F.least(demand, available)) * price * rate,
            "usual_revenue": _to_units(F.least(base, available)) * price,
        }
    )
    margin = 1 - rate * policy.cost_pct / 100
    return projected.withColumns(
        {
            "profit": revenue * margin,
            "margin": F.when(revenue > 0, margin).otherwise(0.0),
            "revenue_change": divide_if_positive(
                revenue - F.col("usual_revenue"), "usual_revenue"
            ),
            "hotness": SALES_CLASSES.label(
                fill_null("total_qty", DEFAULT_YEARLY_UNITS)
            ),
        }
    )


def plan_discounts(
    products: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Select the best rate for each product and project its outcome."""
    offers = with_best_rate(products, policy).withColumnRenamed("best_pct", "rate_pct")
    return with_projected_outcome(offers, policy)


def simulate_all_rates(
    products: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Project each product's outcome at every candidate rate, flagging the best with ``is_chosen``."""
    offers = with_best_rate(products, policy).withColumn(
        "rate_pct", F.explode(F.lit(policy.rates))
    )
    is_chosen = flag(F.col("rate_pct") == F.col("best_pct"))
    return with_projected_outcome(offers, policy).withColumn("is_chosen", is_chosen)


def portfolio_aggs() -> list[Column]:
    """Return the aggregate expressions for a group of products in a discount plan."""
    return [
        row_count("products"),
        F.count_if(F.col("stock_gap") > 0).alias("short_products"),
        *sum_columns("stock"),
        _to_units(sum_or_zero("demand_365")).alias("demand"),
        *sum_columns("revenue", "profit"),
        (sum_or_zero(F.col("price") * F.col("stock")) * FULL_PRICE_SELL_THROUGH).alias(
            "list_revenue"
        ),
        F.avg("margin").alias("avg_margin"),
    ]


def classify_subcategory_risk(plan: DataFrame) -> DataFrame:
    """Aggregate a plan by subcategory and classify each as overstock, normal or stockout risk."""
    turnover = F.col("turnover")
    risk = first_match(
        (turnover <= 0.5, "积压"), (turnover <= 2, "正常"), otherwise="高危"
    )
    return (
        plan.groupBy("subcategory")
        .agg(*portfolio_aggs())
        .dropna(subset="subcategory")
        .withColumn("turnover", safe_divide("demand", "stock"))
        .withColumn("risk", risk)
    )


def _base_demand(policy: DiscountPolicy) -> Column:
    """Return full-price demand, scaled by 365 so that comparisons with stock are exact."""
    reported_units = fill_null("total_qty", DEFAULT_YEARLY_UNITS)
    yearly_units = F.when(reported_units > 0, reported_units).otherwise(
        FALLBACK_DAILY_UNITS * DAYS_PER_YEAR
    )
    return yearly_units * F.lit(Decimal(policy.forecast_days))


def _available_stock(policy: DiscountPolicy) -> Column:
    """Return stock net of safety stock, scaled by 365."""
    return F.col("stock") * F.lit(
        DAYS_PER_YEAR * (100 - Decimal(policy.safety_stock_pct)) / 100
    )


def _to_units(scaled_qty: Column) -> Column:
    return scaled_qty.cast("double") / DAYS_PER_YEAR


def discount_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **policy: Any
) -> DataFrame:
    """Choose each uploaded product's discount. Keyword arguments set the ``DiscountPolicy``."""
    plan = format_output(
        plan_discounts(
            Tables(spark, data_dir).price_uploads(), DiscountPolicy(**policy)
        ),
        "row_no product_id rate new_price demand stock_gap revenue profit revenue_change hotness",
    )
    Output(spark, out_dir).csv("discount_plan", plan)
    return plan


def discount_rate_scenarios(
    spark: SparkSession, data_dir: str, **policy: Any
) -> DataFrame:
    """Simulate every candidate rate for each uploaded product and flag the selected rate."""
    return format_output(
        simulate_all_rates(
            Tables(spark, data_dir).price_uploads(), DiscountPolicy(**policy)
        ),
        """row_no product_id rate_pct new_price demand stock_gap revenue revenue_change profit
        margin is_chosen""",
    )


def discount_category_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **policy: Any
) -> DataFrame:
    """Aggregate the discount plan by subcategory, classify stock risk and write portfolio reports."""
    out = Output(spark, out_dir)
    products = Tables(spark, data_dir).price_uploads()
    plan = materialize(plan_discounts(products, DiscountPolicy(**policy)))
    margins = plan.select(ROW_NO, "product_id", "product_name", "rate", "margin")
    out.figures("discount_portfolio", collect_metrics(plan.agg(*portfolio_aggs())))
    out.report("products_per_rate", label_counts(plan, "rate", "products"))
    out.report(
        "highest_margins", top_n(margins, 10, [F.desc("margin"), ROW_NO], "margin_rank")
    )
    return classify_subcategory_risk(plan)
