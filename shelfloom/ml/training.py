"""Training, evaluation and persistence of a task's candidate models."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import flag, row_count, sum_or_zero
from shelfloom.ml.candidates import WEIGHT, constant_model, fit_pipeline, learner_inputs
from shelfloom.ml.store import SavedModels
from shelfloom.ml.task import BINARY, ORDINAL, REGRESSION, Task
from shelfloom.operators import classification_metrics as classified
from shelfloom.operators.quantiles import quartiles
from shelfloom.operators.regression_metrics import unpivot_predictions, error_metrics
from shelfloom.operators.splits import is_held_out, cache_for_training
from shelfloom.sources.files import StoragePath
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.workspace import new_scratch_path, materialize, run_concurrently

DECISION_THRESHOLD = 0.5
TREE_MODELS = ("forest", "boosted")
BUSY_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run.

    ``tested`` holds the test set targets and one prediction column per candidate.
    """

    models: SavedModels
    examples: DataFrame
    tested: DataFrame
    profile: dict[str, Any]
    metrics: dict[str, dict[str, Any]]

    def predictions(self, name: str) -> DataFrame:
        """Return the best model's predictions for all examples, with ``is_test`` and ``model_name``."""
        task = self.models.task
        best_model_name = F.lit(self.models.best).alias("model_name")
        scored_df = self.models.score(self.examples, name)
        return scored_df.select(
            *task.keys, task.target, "is_test", best_model_name, name
        )


def train(
    task: Task, examples: DataFrame, out: Output, *, stored: bool = False, **budget: int
) -> TrainingResult:
    """Fit all candidates on the same training set and select the best on the test set.

    Unless ``examples`` already has an ``is_test`` column, 20% is held out by key. Encodings are
    fitted on the training set only, to avoid target leakage. Models are saved to
    ``models/<task>`` in the output directory, which also receives their metrics and reports.
    Set ``stored`` to skip materialization when the examples come from a persisted table.
    ``budget`` overrides any of the task's training budgets, such as ``forest_trees``.
    """
    task = task.with_budget(**budget)
    if "is_test" not in examples.columns:
        examples = examples.withColumn("is_test", is_held_out(task.keys))
    if not stored:
        examples = materialize(examples)
    profile = _profile_dataset(task, examples)
    if task.kind == ORDINAL:
        observed_levels = [
            level for level in task.levels if profile["training_classes"][level]
        ]
        task = replace(task, levels=observed_levels or task.levels[:1])

    models = SavedModels.begin(out.spark, _model_folder(task, out), task)
    models.fit_encodings(examples.filter(_is_train_row()))
    required_cols = list(
        dict.fromkeys([*task.keys, *task.features, task.target, "is_test"])
    )
    encoded_df = format_output(models.encode(examples).select(required_cols))
    train_df = encoded_df.filter(_is_train_row())
    input_cols = [task.target, *learner_inputs(task)]
    with cache_for_training(
        train_df, task.keys, profile["rows"], input_cols
    ) as cached_df:
        _fit_candidates(models, cached_df, profile)
    test_df = encoded_df.filter(~_is_train_row())
    for candidate in task.candidates:
        test_df = models.predict(test_df, candidate, candidate)
    test_df = materialize(test_df.select(task.target, *task.candidates))

    metrics = _evaluate_candidates(task, test_df, out)
    models.finish(
        min(
            task.candidates,
            key=lambda name: (-_selection_score(metrics[name], task), name),
        )
    )
    tree_candidates = [name for name in task.candidates if name in TREE_MODELS]
    importances = {name: dict(models.importances(name)) for name in tree_candidates}
    report = {
        **profile,
        "best": models.best,
        "metrics": metrics,
        "importances": importances,
    }
    out.figures(f"{task.name}_training", report)
    return TrainingResult(models, examples, test_df, profile, metrics)


def load_or_train(
    task: Task,
    load_examples: Callable[[], DataFrame],
    out: Output,
    model_dir: str | None = None,
) -> SavedModels:
    """Load saved models from ``model_dir``, or from the output directory if it is not given.

    In the latter case, models are trained and saved first if none exist yet.
    """
    if model_dir is None and not SavedModels.exist(out.spark, _model_folder(task, out)):
        train(task, load_examples(), out)
    return SavedModels.load(out.spark, model_dir or _model_folder(task, out))


def encode_in_sample(task: Task, examples: DataFrame) -> DataFrame:
    """Fit and apply the task's label and target encodings in-sample, for feature exploration.

    Each row's label leaks into its target encodings, which is why :func:`train` fits its own.
    """
    spark = examples.sparkSession
    models = SavedModels(spark, new_scratch_path(spark, "scratch"), task)
    models.fit_encodings(examples)
    StoragePath(spark, models.folder).discard_on_exit()
    return models.encode(examples)


def with_predicted_label(predictions: DataFrame) -> DataFrame:
    """Add a ``predicted`` flag that is set when ``probability`` exceeds ``DECISION_THRESHOLD``."""
    return predictions.withColumn(
        "predicted", flag(F.col("probability") > DECISION_THRESHOLD)
    )


def _model_folder(task: Task, out: Output) -> str:
    return out.path(f"models/{task.name}")


def _is_train_row() -> Column:
    return F.col("is_test") == 0


def _profile_dataset(task: Task, examples: DataFrame) -> dict[str, Any]:
    """Compute row counts, plus class counts or target statistics for the full and training sets."""
    target = F.col(task.target)
    if task.kind == REGRESSION:
        name, summary_fn = "target", _target_stats
    else:
        name = "classes"
        summary_fn = partial(_class_counts, task.levels or (0, 1))
    profile_df = examples.agg(
        row_count("rows"),
        sum_or_zero("is_test").alias("test_rows"),
        summary_fn(target).alias(name),
        summary_fn(F.when(_is_train_row(), target)).alias(f"training_{name}"),
    )
    profile = collect_metrics(profile_df)
    if task.kind == REGRESSION:
        target_df = examples.select(*task.keys, target.cast("double"))
        profile["target"]["median"] = quartiles(target_df, [task.target])[0].median
    return profile


def _target_stats(target: Column) -> Column:
    value = target.cast("double")
    return F.struct(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.avg(value).alias("mean"),
    )


def _class_counts(classes: Sequence[Any], target: Column) -> Column:
    return F.struct(
        *[F.count_if(target == label).alias(str(label)) for label in classes]
    )


def _get_constant_label(task: Task, profile: dict[str, Any]) -> float | None:
    """Return the label shared by all training rows, 0 if there are no rows, or None if it varies."""
    if task.kind == ORDINAL:
        return 0.0 if len(task.levels) == 1 else None
    if task.kind == BINARY:
        negatives, positives = profile["training_classes"].values()
        return None if negatives and positives else float(positives > 0)
    stats = profile["training_target"]
    if stats["min"] != stats["max"]:
        return None
    return math.log1p(stats["min"] or 0) if task.log_target else stats["min"] or 0.0


def _fit_candidates(
    models: SavedModels, rows: DataFrame, profile: dict[str, Any]
) -> None:
    task = models.task
    constant_label = _get_constant_label(task, profile)
    rows = rows.withColumn("label", task.label())
    if task.balanced and constant_label is None:
        negatives, positives = profile["training_classes"].values()
        rows = rows.withColumn(
            WEIGHT, balanced_class_weight(F.col("label"), negatives, positives)
        )

    def fit_and_save(candidate: str) -> None:
        if constant_label is None:
            models.save_pipeline(candidate, fit_pipeline(task, candidate, rows))
        else:
            models.save_pipeline(candidate, constant_model(constant_label))

    # Each tree estimator caches its own copy of the data and rereads whatever does not fit in
    # memory on every pass, so fit sequentially when the data already saturates all cores.
    if (
        profile["rows"]
        >= BUSY_ROWS_PER_CORE * models.spark.sparkContext.defaultParallelism
    ):
        for candidate in task.candidates:
            fit_and_save(candidate)
    else:
        run_concurrently(
            models.spark,
            *[partial(fit_and_save, candidate) for candidate in task.candidates],
        )


def balanced_class_weight(label: Column, negatives: int, positives: int) -> Column:
    """Return sample weights that sum to the row count and give each class half the total."""
    return (
        (negatives + positives) / 2 / F.when(label == 1, positives).otherwise(negatives)
    )


def _evaluate_candidates(
    task: Task, test_df: DataFrame, out: Output
) -> dict[str, dict[str, Any]]:
    """Export the test metrics and return them by candidate; they are empty without test rows."""
    prediction_cols = {name: name for name in task.candidates}
    if task.kind == BINARY:
        label_counts = classified.count_labels_by_threshold(
            test_df, task.target, prediction_cols
        )
        roc_points = materialize(classified.compute_roc_points(label_counts))
        out.csv(f"{task.name}_roc_points", roc_points)
        predicted_positive = F.col("threshold") > DECISION_THRESHOLD
        metrics = classified.binary_metrics(
            roc_points, prediction_cols, predicted_positive
        )
    elif task.kind == ORDINAL:
        metrics = classified.multiclass_metrics(test_df, task.target, prediction_cols)
    else:
        metrics = error_metrics(
            unpivot_predictions(test_df, task.target, prediction_cols)
        )
    metrics = metrics.withColumnRenamed(metrics.columns[0], "model_name")
    metric_rows = [
        row.asDict() for row in out.metrics(f"{task.name}_metrics", metrics).collect()
    ]
    return {name: {} for name in task.candidates} | {
        row.pop("model_name"): row for row in metric_rows
    }


def _selection_score(metrics: dict[str, Any], task: Task) -> float:
    value = metrics.get(task.best_by)
    return -math.inf if value is None else value
