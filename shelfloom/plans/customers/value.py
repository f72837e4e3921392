"""Dealer segmentation by weighted percentiles of recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import safe_divide, row_count, sum_columns
from shelfloom.functions.bands import Bands, map_values
from shelfloom.operators.joins import with_global_aggregates
from shelfloom.operators.quantiles import compute_average_ranks, quartiles
from shelfloom.operators.summaries import filter_by_values
from shelfloom.plans.customers.rfm import (
    WIN_BACK_SHARE,
    dealer_totals,
    spend_at_risk,
    with_recency,
)
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

# The weights of recency, frequency and spend in the score, in percent.
WEIGHTS = (20, 30, 50)

# Priority, budget share and marketing actions per segment, in ascending score order.
SEGMENT_PLANS = {
    "流失风险": ("P4", 0.05, "由业务员上门了解停购原因，再谈恢复合作的条件"),
    "待激活客户": ("P3", 0.10, "主动联系，给下一张订单一个有期限的让利"),
    "普通客户": ("P2", 0.15, "纳入统一的活动通知，不单独投入"),
    "潜力客户": ("P1", 0.30, "按其常购品类报价，用阶梯返利做大订单"),
    "优质客户": ("P0", 0.40, "指定专人对接，紧俏货和新货先给他们"),
}
SEGMENTS = Bands((20, 40, 60, 80), tuple(SEGMENT_PLANS), upper_included=False)
AT_RISK_SEGMENTS = SEGMENTS.labels[:2]


def score_by_percentiles(
    totals: DataFrame, weights: tuple[int, int, int] = WEIGHTS
) -> DataFrame:
    """Score each dealer with a non-null ID from 0 to 100. Identical RFM values get equal scores."""
    dealers = with_recency(materialize(totals)).dropna(subset="customer_id")
    ranked = compute_average_ranks(
        dealers, "customer_id", ["recency_days", "frequency", "monetary"]
    )
    num_rows = F.col("ranked_rows")
    ranks = (
        num_rows - F.col("recency_days_rank"),
        F.col("frequency_rank"),
        F.col("monetary_rank"),
    )
    # Ranks are multiples of 0.5 and weights are integers, so dividing once keeps boundary scores exact.
    weighted_sum = sum(weight * rank for weight, rank in zip(weights, ranks))
    return ranked.select(
        *dealers.columns,
        *[
            safe_divide(100 * rank, num_rows).alias(f"{prefix}_pct")
            for prefix, rank in zip("rfm", ranks)
        ],
        safe_divide(weighted_sum, num_rows).alias("score"),
    ).withColumn("segment", SEGMENTS.label("score"))


def summarize_segments(scores: DataFrame) -> DataFrame:
    """Aggregate dealer count and spend per segment, and add each segment's marketing plan."""
    segments = materialize(
        scores.groupBy("segment").agg(row_count("customers"), *sum_columns("monetary"))
    )
    plan_cols = {
        name: map_values(
            "segment", {label: plan[i] for label, plan in SEGMENT_PLANS.items()}
        )
        for i, name in enumerate(("priority", "budget_share", "actions"))
    }
    return (
        with_global_aggregates(
            segments, all_customers=F.sum("customers"), all_monetary=F.sum("monetary")
        )
        .withColumns(
            {
                "customer_share": safe_divide("customers", "all_customers"),
                "monetary_share": safe_divide("monetary", "all_monetary"),
                **plan_cols,
            }
        )
        .drop("all_customers", "all_monetary")
    )


def find_high_value_at_risk(
    scores: DataFrame, segments: tuple[str, ...] = AT_RISK_SEGMENTS
) -> DataFrame:
    """Return dealers in the given segments whose spend is above the median of all dealers.

    Above-median spend alone contributes at least 25 points, which exceeds the lowest segment's
    upper bound, so the default covers the two lowest segments.
    """
    scores = materialize(scores)
    (spend,) = quartiles(scores, ["monetary"])
    alerts = filter_by_values(scores, segment=segments).filter(
        F.col("monetary") > F.lit(spend.median)
    )
    return alerts.withColumn("recoverable", F.col("monetary") * WIN_BACK_SHARE)


def customer_value_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment: str | None = None,
) -> DataFrame:
    """Assign each dealer a weighted percentile score and a segment.

    ``segment`` filters only the CSV export, which is sorted by descending score.
    """
    scores = materialize(_load_scores(spark, data_dir))
    export_df = filter_by_values(scores, segment=segment).orderBy(
        F.desc("score"), "customer_id"
    )
    Output(spark, out_dir).csv("customer_value_scores", export_df)
    return format_output(scores)


def customer_segment_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the dealer count, spend and marketing plan for each segment."""
    segments = summarize_segments(_load_scores(spark, data_dir))
    Output(spark, out_dir).report("segment_plans", segments)
    return format_output(
        segments,
        "segment customers customer_share monetary monetary_share priority budget_share",
    )


def high_value_churn_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List dealers with above-median spend who are in the at-risk segments."""
    alerts = find_high_value_at_risk(_load_scores(spark, data_dir))
    Output(spark, out_dir).figures(
        "spend_at_risk", collect_metrics(spend_at_risk(alerts))
    )
    return format_output(
        alerts, "customer_id segment score recency_days frequency monetary recoverable"
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_by_percentiles(dealer_totals(Tables(spark, data_dir).dated_lines()))
