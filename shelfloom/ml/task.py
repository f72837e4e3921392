"""Supervised learning task definitions. A task is plain data and is saved with its models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import clip_lower

BINARY = "binary"
ORDINAL = "ordinal"
REGRESSION = "regression"

# Maps each training budget that jobs accept to the candidate models and Spark ML parameter it sets.
BUDGET_PARAMS = {
    "forest_trees": (["forest"], "numTrees"),
    "forest_depth": (["forest"], "maxDepth"),
    "boosted_trees": (["boosted"], "maxIter"),
    "boosted_depth": (["boosted"], "maxDepth"),
    "epochs": (["neural", "recurrent"], "maxIter"),
}


@dataclass(frozen=True)
class Task:
    """A supervised learning problem.

    Attributes:
        name: The directory name of the saved models, and the prefix of their reports.
        kind: ``BINARY`` for a 0/1 target, ``ORDINAL`` for one of ``levels``, or ``REGRESSION``.
        keys: The columns that identify an example and determine the train/test split.
        target: The column to predict.
        features: The numeric feature columns, including those added by encodings.
        candidates: The model types to compare.
        best_by: The test metric to maximise during model selection.
        codes: Label-encoded features, each mapped to its source string column.
        rates: Target-encoded features (mean target per group), each mapped to its grouping columns.
        unseen_rate: The default target encoding for groups not seen in training.
        levels: The labels of an ordinal target, in ascending order.
        balanced: Whether to give both classes of a binary target equal total weight.
        log_target: Whether to train on ln(1 + target). Negative targets and predictions are
            clipped to 0.
        tuning: Spark ML parameter overrides for each candidate.
    """

    name: str
    kind: str
    keys: Sequence[str]
    target: str
    features: Sequence[str]
    candidates: Sequence[str]
    best_by: str
    codes: Mapping[str, str] = field(default_factory=dict)
    rates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unseen_rate: float = 0.5
    levels: Sequence[str] = ()
    balanced: bool = False
    log_target: bool = False
    tuning: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def with_budget(self, **budget: int) -> Task:
        """Return a copy of the task with the given ``BUDGET_PARAMS`` overrides applied."""
        if unknown := budget.keys() - BUDGET_PARAMS.keys():
            raise ValueError(
                f"{sorted(unknown)} are not among the budgets {list(BUDGET_PARAMS)}"
            )
        tuning = {name: dict(parameters) for name, parameters in self.tuning.items()}
        for name, value in budget.items():
            candidates, parameter = BUDGET_PARAMS[name]
            for candidate in candidates:
                tuning.setdefault(candidate, {})[parameter] = value
        return replace(self, tuning=tuning)

    def label(self) -> Column:
        """Convert the target to a numeric Spark ML label."""
        target = F.col(self.target)
        if self.kind == ORDINAL:
            target = F.array_position(F.lit(list(self.levels)), target) - 1
        return (
            F.log1p(clip_lower(target, 0)) if self.log_target else target.cast("double")
        )

    def estimate(self, predictions: DataFrame) -> Column:
        """Convert model output to a probability, ordinal level or value on the target's scale."""
        prediction = F.col("prediction")
        if self.kind == BINARY and "probability" in predictions.columns:
            return vector_to_array(F.col("probability"))[1]
        if self.kind == ORDINAL:
            level_index = F.least(
                clip_lower(F.rint(prediction), 0), F.lit(len(self.levels) - 1)
            )
            return F.get(F.lit(list(self.levels)), level_index.cast("int"))
        return clip_lower(F.expm1(prediction), 0.0) if self.log_target else prediction
