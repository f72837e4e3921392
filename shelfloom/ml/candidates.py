"""Candidate models for a task, built as Spark ML pipelines that take feature columns as input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, classification, regression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.ml.neural import NetworkRegressor
from shelfloom.ml.task import BINARY, REGRESSION, Task
from shelfloom.operators.splits import SEED

FEATURES, WEIGHT = "features", "weight"

_FOREST_PARAMS = {"numTrees": 16, "maxDepth": 7, "minInstancesPerNode": 2, "seed": SEED}
_BOOSTED_PARAMS = {
    "maxIter": 15,
    "maxDepth": 4,
    "stepSize": 0.3,
    "minInstancesPerNode": 2,
    "seed": SEED,
}

# For noisy targets, where deep trees with small leaves would overfit.
REGULARIZED_TREE_PARAMS = {
    "forest": {"maxDepth": 6, "minInstancesPerNode": 40},
    "boosted": {"maxDepth": 3, "maxIter": 12, "minInstancesPerNode": 40},
}

# These use gradient-based optimisation, which a few outlier amounts or delays would dominate.
_NEEDS_SCALING = ("logistic", "neural", "recurrent")


def build_pipeline(task: Task, candidate: str) -> Pipeline:
    """Build the unfitted pipeline for a candidate model."""
    estimator = _build_estimator(task, candidate).setParams(
        **task.tuning.get(candidate, {})
    )
    if task.balanced:
        estimator.setWeightCol(WEIGHT)
    if candidate in _NEEDS_SCALING:
        return Pipeline(stages=[*_log_and_standardize(task.features), estimator])
    assembler = VectorAssembler(inputCols=list(task.features), outputCol=FEATURES)
    return Pipeline(stages=[assembler, estimator])


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Return the same values as ``VectorAssembler`` in a dense vector, cheaper to build and read.

    Like the assembler, it raises an error on null or NaN.
    """
    values = F.array(*[F.col(name).cast("double") for name in feature_cols])
    # Evaluates to null if the array contains a null but no NaN.
    has_nan = F.array_contains(values, float("nan"))
    validated = F.when(~has_nan, values).otherwise(
        F.raise_error("A feature is null or NaN")
    )
    return array_to_vector(validated).alias(FEATURES)


def learner_inputs(task: Task) -> list[Column]:
    """Return the input columns for :func:`fit_pipeline`: one vector shared by all candidates that
    use unscaled features, and the individual feature columns if any candidate needs scaling.
    """
    needs_scaling = [candidate in _NEEDS_SCALING for candidate in task.candidates]
    feature_cols = [F.col(name) for name in task.features] if any(needs_scaling) else []
    return (
        feature_cols
        if all(needs_scaling)
        else [*feature_cols, feature_vector(task.features)]
    )


def fit_pipeline(task: Task, candidate: str, rows: DataFrame) -> PipelineModel:
    """Fit a candidate on labelled :func:`learner_inputs`. The fitted model takes feature columns."""
    pipeline = build_pipeline(task, candidate)
    if candidate in _NEEDS_SCALING:
        return pipeline.fit(rows.drop(FEATURES))
    assembler, estimator = pipeline.getStages()
    return PipelineModel([assembler, estimator.fit(rows)])


def constant_model(label: float) -> PipelineModel:
    """Return a model that always predicts ``label``, for data with at most one distinct label."""
    statement = f"SELECT *, DOUBLE({label!r}) AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def _build_estimator(task: Task, candidate: str) -> Estimator:
    is_regression = task.kind == REGRESSION
    match candidate:
        case "linear" if is_regression:
            return regression.LinearRegression(regParam=1e-9)
        case "ridge" if is_regression:
            return regression.LinearRegression(regParam=1.0)
        case "logistic" if not is_regression:
            return classification.LogisticRegression(
                regParam=1e-4, maxIter=40, tol=1e-5
            )
        case "forest" if is_regression:
            return regression.RandomForestRegressor(
                **_FOREST_PARAMS, featureSubsetStrategy="0.5"
            )
        case "forest":
            return classification.RandomForestClassifier(**_FOREST_PARAMS)
        case "boosted" if task.kind == BINARY:
            return classification.GBTClassifier(**_BOOSTED_PARAMS)
        case "boosted":
            # GBTClassifier is binary only, so ordinal tasks use regression on the level ranks.
            return regression.GBTRegressor(**_BOOSTED_PARAMS)
        case "neural" if task.kind == BINARY:
            return classification.MultilayerPerceptronClassifier(
                layers=[len(task.features), 8, 2], maxIter=40, blockSize=1024, seed=SEED
            )
        case "neural" if is_regression:
            return NetworkRegressor().setParams(architecture="dense")
        case "recurrent" if is_regression:
            return NetworkRegressor().setParams(architecture="lstm", hiddenUnits=[16])
    raise ValueError(f"There is no {candidate!r} model for {task.kind} tasks")


def _log_and_standardize(feature_cols: Sequence[str]) -> list:
    log_exprs = ", ".join(
        f"signum({name}) * log1p(abs({name})) AS _log_{name}" for name in feature_cols
    )
    return [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_log_{name}" for name in feature_cols], outputCol="_logs"
        ),
        StandardScaler(inputCol="_logs", outputCol=FEATURES, withMean=True),
    ]
