"""Feature scaling by population standard deviation (Spark's StandardScaler uses the sample one)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import safe_divide
from shelfloom.sources.output import collect_metrics


def mean_stddev_aggs(column: str) -> list[Column]:
    """Build ``mean`` and ``deviation`` aggregates. A constant column's deviation is exactly 0."""
    value = F.col(column).cast("double")
    stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
    return [F.avg(value).alias("mean"), stddev.alias("deviation")]


def standardize(column: str, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or 0 for a constant column."""
    return safe_divide(F.col(column).cast("double") - mean, stddev, default=0)


@dataclass(frozen=True)
class ScalingParams:
    """The ``mean`` and ``deviation`` of each feature, in feature vector order."""

    coordinates: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalingParams:
        aggs = [F.struct(*mean_stddev_aggs(name)).alias(name) for name in columns]
        return cls(collect_metrics(df.agg(*aggs)))

    def apply(self) -> Column:
        """Return the standardised features as an array column."""
        z_scores = [
            standardize(name, F.lit(stats["mean"]), F.lit(stats["deviation"]))
            for name, stats in self.coordinates.items()
        ]
        return F.array(*z_scores)
