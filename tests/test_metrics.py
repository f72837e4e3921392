"""Validate model metrics against their standard formulas."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfloom.operators import classification_metrics as classified
from shelfloom.operators.regression_metrics import (
    unpivot_predictions,
    bin_residuals,
    error_metrics,
)
from tests.comparing import index_rows_by_key


@pytest.fixture
def dice():
    return np.random.default_rng(3)


def compute_binary_metrics(spark, labels, scores):
    df = spark.createDataFrame(pa.table({"label": labels, "score": scores}))
    roc_df = classified.compute_roc_points(
        classified.count_labels_by_threshold(df, "label", {"model": "score"})
    )
    return classified.binary_metrics(
        roc_df, ["model"], F.col("threshold") > 0.5
    ).first()


def test_auc_counts_all_pairs_with_half_weight_for_ties(scattered, dice):
    labels = dice.integers(0, 2, 300)
    scores = np.round(dice.random(300) * 0.7 + labels * 0.3, 1)
    metrics = compute_binary_metrics(scattered, labels, scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    predicted_positive = scores > 0.5
    precision = labels[predicted_positive].mean()
    recall = predicted_positive[labels == 1].mean()
    assert metrics.auc == pytest.approx((np.sign(margins).mean() + 1) / 2)
    assert metrics.accuracy == pytest.approx((predicted_positive == labels).mean())
    assert (metrics.precision_score, metrics.recall_score) == pytest.approx(
        (precision, recall)
    )
    assert metrics.f1 == pytest.approx(2 / (1 / precision + 1 / recall))


def test_single_class_gives_null_auc_and_zero_for_undefined_ratios(spark):
    metrics = compute_binary_metrics(spark, [0, 0], [0.1, 0.2])
    assert (metrics.auc, metrics.accuracy, metrics.precision_score, metrics.f1) == (
        None,
        1,
        0,
        0,
    )


def test_multiclass_metrics_are_weighted_by_support(spark):
    df = spark.createDataFrame(
        pa.table({"label": list("aaaabbc"), "answer": list("aaabbaa")})
    )
    metrics = classified.multiclass_metrics(df, "label", {"model": "answer"}).first()
    assert metrics.accuracy == metrics.recall_score == pytest.approx(4 / 7)
    assert metrics.precision_score == pytest.approx((4 * 3 / 5 + 2 * 1 / 2) / 7)
    assert metrics.f1 == pytest.approx((4 * 6 / 9 + 2 * 2 / 4) / 7)


def test_regression_metrics_are_numerically_stable_for_large_targets(scattered, dice):
    target = 1e11 + dice.integers(0, 50, 200)
    prediction = target + dice.integers(-9, 9, 200)
    df = scattered.createDataFrame(pa.table({"target": target, "guess": prediction}))
    metrics = error_metrics(
        unpivot_predictions(df, "target", {"model": "guess"})
    ).first()
    errors = np.abs(target - prediction)
    assert (metrics.cases, metrics.mae) == (200, pytest.approx(errors.mean()))
    assert metrics.r2 == pytest.approx(1 - (errors**2).mean() / target.var())


def test_mape_excludes_zero_targets(spark):
    df = spark.createDataFrame(pa.table({"target": [0, 10], "guess": [5.0, 12.0]}))
    assert (
        error_metrics(unpivot_predictions(df, "target", {"model": "guess"}))
        .first()
        .mape
        == 0.2
    )


def test_residual_bins_include_lower_bound(spark):
    df = spark.range(31).withColumn("third", F.lit(1 / 3))
    bins_df = bin_residuals(
        unpivot_predictions(df, "id", {"rising": "third", "perfect": "id"})
    )
    counts = {
        key: row.cases
        for key, row in index_rows_by_key(bins_df, "predictor", "bin_no").items()
    }
    assert [counts["rising", bin_no] for bin_no in range(1, 31)] == [1] * 29 + [2]
    assert [counts["perfect", bin_no] for bin_no in range(1, 31)] == [0] * 15 + [31] + [
        0
    ] * 14
