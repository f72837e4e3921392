"""Evaluate simple baseline predictors that a trained model must beat to be worth using."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    fill_null,
    safe_divide,
    row_count,
    sum_columns,
)
from shelfloom.functions.dates import seconds_between
from shelfloom.ml.payments import build_payment_examples
from shelfloom.ml.refunds import paid_orders
from shelfloom.operators.classification_metrics import (
    binary_metrics,
    compute_roc_points,
    count_labels_by_threshold,
)
from shelfloom.operators.encoding import positive_rate, count_binary_labels
from shelfloom.operators.joins import join_lookup, global_aggregate
from shelfloom.operators.regression_metrics import bin_residuals, error_metrics
from shelfloom.operators.summaries import unpivot_values
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

# The grouping columns for each baseline.
PAY_RATE_SCORERS = {"band_part": ["gross_band", "day_part"], "province": ["province"]}
MEAN_QTY_PREDICTORS = {"product_mean": "product_id", "province_mean": "province"}


def evaluate_pay_rate_baselines(examples: DataFrame) -> DataFrame:
    """Evaluate baselines that predict payment when a group's pay rate is at least the overall rate.

    All orders in a group have the same score, so per-group label counts are sufficient.
    """
    keys = [key for group_cols in PAY_RATE_SCORERS.values() for key in group_cols]
    label_counts = materialize(count_binary_labels(examples, keys, "is_paid"))
    pay_rate = positive_rate()
    scorer_counts = [
        label_counts.groupBy(group_cols)
        .agg(pay_rate.alias("threshold"), *sum_columns("positives", "negatives"))
        .withColumn("scorer", F.lit(name))
        .drop(*group_cols)
        for name, group_cols in PAY_RATE_SCORERS.items()
    ]
    by_threshold = reduce(DataFrame.unionByName, scorer_counts).groupBy(
        "scorer", "threshold"
    )
    roc_points = compute_roc_points(
        by_threshold.agg(*sum_columns("positives", "negatives"))
    )
    predictions = roc_points.withColumn(
        "says_yes", F.col("threshold") >= global_aggregate(label_counts, pay_rate)
    )
    return binary_metrics(predictions, PAY_RATE_SCORERS, F.col("says_yes"))


def predict_group_means(dated_lines: DataFrame) -> DataFrame:
    """Predict positive quantities by group mean, with one weighted row per group and quantity."""
    group_cols = ["predictor", "group"]
    weighted_targets = materialize(
        dated_lines.filter(F.col("qty") > 0)
        .select(
            unpivot_values(MEAN_QTY_PREDICTORS, *group_cols),
            F.col("qty").cast("double").alias("target"),
        )
        .groupBy(*group_cols, "target")
        .agg(row_count("weight"))
    )
    mean_qty = safe_divide(F.sum(F.col("target") * F.col("weight")), F.sum("weight"))
    return join_lookup(
        weighted_targets,
        weighted_targets.groupBy(group_cols).agg(mean_qty.alias("prediction")),
        group_cols,
    )


def classifier_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute metrics for both pay-rate baselines, including the confusion matrix and AUC."""
    metrics = evaluate_pay_rate_baselines(
        build_payment_examples(Tables(spark, data_dir).located_orders())
    )
    return Output(spark, out_dir).metrics("classifier_metrics", metrics)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curves for order value and payment delay as refund scores."""
    scores = {
        "gross": "gross",
        "delay": fill_null(seconds_between("created_at", "paid_at"), 0.0),
    }
    label_counts = count_labels_by_threshold(
        paid_orders(Tables(spark, data_dir).orders()), "is_refunded", scores
    )
    return format_output(
        compute_roc_points(label_counts),
        "scorer point_no threshold true_pos false_pos tpr fpr",
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate product and province means as predictions of line quantity."""
    metrics = error_metrics(predict_group_means(Tables(spark, data_dir).dated_lines()))
    return Output(spark, out_dir).metrics(
        "regression_metrics", metrics.withColumnRenamed("cases", "line_count")
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a histogram of residuals for both line quantity baselines."""
    predictions = materialize(
        predict_group_means(Tables(spark, data_dir).dated_lines())
    )
    return bin_residuals(predictions, bins).withColumnRenamed("cases", "line_count")
