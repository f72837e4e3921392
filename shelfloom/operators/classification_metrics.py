"""Exact classification metrics for any DataFrame of labels and scores."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    ColumnOrName,
    as_column,
    safe_divide,
    row_count,
    sum_or_zero,
)
from shelfloom.operators.encoding import count_binary_labels
from shelfloom.operators.ordering import with_running_totals
from shelfloom.operators.summaries import unpivot_values
from shelfloom.workspace import materialize


def count_labels_by_threshold(
    df: DataFrame, label_col: str, scores: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Count ``positives`` (label 1) and ``negatives`` per ``scorer`` and ``threshold``."""
    double_scores = {
        name: as_column(score).cast("double") for name, score in scores.items()
    }
    scores_df = df.select(
        label_col, unpivot_values(double_scores, "scorer", "threshold")
    )
    return count_binary_labels(scores_df, ["scorer", "threshold"], label_col)


def compute_roc_points(label_counts: DataFrame) -> DataFrame:
    """Compute each scorer's full ROC curve from its label counts, by descending threshold."""
    label_counts = materialize(label_counts)
    roc_points = with_running_totals(
        label_counts,
        keys=["scorer"],
        order=[F.desc("threshold")],
        totals={
            "point_no": F.lit(1),
            "true_pos": "positives",
            "false_pos": "negatives",
        },
    )
    # Safe to broadcast: one row per scorer, and the number of scorers is small and fixed.
    class_totals = label_counts.groupBy("scorer").agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    return roc_points.join(F.broadcast(class_totals), "scorer").select(
        *roc_points.columns,
        safe_divide("true_pos", "all_positives").alias("tpr"),
        safe_divide("false_pos", "all_negatives").alias("fpr"),
    )


def binary_metrics(
    roc_points: DataFrame, scorers: Iterable[str], predicted_positive: Column
) -> DataFrame:
    """Compute each scorer's confusion matrix, accuracy, precision, recall, F1 and AUC.

    ``predicted_positive`` is the condition on the ROC points' ``threshold`` under which a row is
    classified as positive.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    # AUC numerator: pairs where the positive scores higher than the negative. Ties count as half.
    concordant_pairs = negatives * (F.col("true_pos") - positives / 2)
    scorers_df = roc_points.sparkSession.range(1).select(
        F.explode(F.lit(list(scorers))).alias("scorer")
    )
    confusion_df = (
        roc_points.unionByName(scorers_df, allowMissingColumns=True)
        .groupBy("scorer")
        .agg(
            sum_or_zero(F.when(predicted_positive, positives)).alias("true_pos"),
            sum_or_zero(F.when(predicted_positive, negatives)).alias("false_pos"),
            sum_or_zero(F.when(~predicted_positive, positives)).alias("false_neg"),
            sum_or_zero(F.when(~predicted_positive, negatives)).alias("true_neg"),
            safe_divide(
                F.sum(concordant_pairs),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("auc"),
        )
    )
    confusion_cols = ["true_pos", "false_pos", "false_neg", "true_neg"]
    tp, fp, fn, tn = map(F.col, confusion_cols)
    return confusion_df.select(
        "scorer",
        *confusion_cols,
        safe_divide(tp + tn, tp + fp + fn + tn, 0).alias("accuracy"),
        safe_divide(tp, tp + fp, 0).alias("precision_score"),
        safe_divide(tp, tp + fn, 0).alias("recall_score"),
        safe_divide(2 * tp, 2 * tp + fp + fn, 0).alias("f1"),
        "auc",
    )


def multiclass_metrics(
    df: DataFrame, label_col: str, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each ``scorer``."""
    confusion_df = (
        df.select(label_col, unpivot_values(predictions, "scorer", "answer"))
        .groupBy("scorer", label_col, "answer")
        .agg(row_count("rows"))
        .withColumns(
            {
                "actual": F.sum("rows").over(Window.partitionBy("scorer", label_col)),
                "claimed": F.sum("rows").over(Window.partitionBy("scorer", "answer")),
            }
        )
    )
    tp = F.when(F.col(label_col) == F.col("answer"), F.col("rows").cast("double"))
    support = F.col("actual")
    predicted_count = F.col("claimed")
    weighted_metrics = {
        "accuracy": tp,
        "precision_score": support * tp / predicted_count,
        "recall_score": tp,
        "f1": support * 2 * tp / (support + predicted_count),
    }
    return confusion_df.groupBy("scorer").agg(
        *[
            safe_divide(sum_or_zero(value), F.sum("rows")).alias(name)
            for name, value in weighted_metrics.items()
        ]
    )
