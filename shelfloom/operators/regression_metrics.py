"""Regression metrics for any table of targets and predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, fill_null, safe_divide
from shelfloom.operators.joins import global_aggregate
from shelfloom.operators.summaries import unpivot_values


def unpivot_predictions(
    df: DataFrame, target: str, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Unpivot to long format for evaluation: ``predictor``, ``prediction``, ``target``, ``weight``.

    The weight is the number of samples a row represents, so identical samples can be pre-aggregated.
    """
    return df.select(
        unpivot_values(predictions, "predictor", "prediction"),
        F.col(target).cast("double").alias("target"),
        F.lit(1).alias("weight"),
    )


def error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute sample count, MSE, RMSE, MAE, MAPE and R² per predictor. MAPE excludes zero targets."""
    target, weight = F.col("target"), F.col("weight")
    # Centre the target near its mean so the single-pass variance is numerically stable.
    centred = predictions.withColumn(
        "offset", target - global_aggregate(predictions, F.avg(target))
    )
    abs_error = F.abs(target - F.col("prediction"))
    offset = F.col("offset")

    def weighted_mean(value: Column) -> Column:
        return safe_divide(
            F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight))
        )

    mse = weighted_mean(abs_error * abs_error)
    variance = weighted_mean(offset * offset) - F.pow(weighted_mean(offset), 2)
    return centred.groupBy("predictor").agg(
        F.sum(weight).alias("cases"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        weighted_mean(abs_error).alias("mae"),
        weighted_mean(safe_divide(abs_error, F.abs(target))).alias("mape"),
        F.when(F.min(target) < F.max(target), 1 - safe_divide(mse, variance)).alias(
            "r2"
        ),
    )


def bin_residuals(predictions: DataFrame, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram of residuals (target minus prediction), including empty bins."""
    residuals = predictions.withColumn(
        "residual", F.col("target") - F.col("prediction")
    )
    min_residual = F.min("residual")
    max_residual = F.max("residual")
    padding = F.when(min_residual == max_residual, 0.5).otherwise(0.0)
    ranges = residuals.groupBy("predictor").agg(
        (min_residual - padding).alias("start"),
        (max_residual - min_residual + 2 * padding).alias("span"),
    )
    start, span = F.col("start"), F.col("span")
    # Round first so floating-point error cannot push a residual on a bin edge into the lower bin.
    bin_index = F.floor(F.rint((F.col("residual") - start) * bins / span * 1e11) / 1e11)
    # Safe to broadcast: there is one row per predictor, and the set of predictors is small and fixed.
    counts = (
        residuals.join(F.broadcast(ranges), "predictor")
        .groupBy(
            "predictor", F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin_no")
        )
        .agg(F.sum("weight").alias("cases"))
    )
    return (
        ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(counts, ["predictor", "bin_no"], "left")
        .select(
            "predictor",
            "bin_no",
            (start + span * (F.col("bin_no") - 1) / bins).alias("lower_edge"),
            (start + span * F.col("bin_no") / bins).alias("upper_edge"),
            fill_null("cases", 0).alias("cases"),
        )
    )
