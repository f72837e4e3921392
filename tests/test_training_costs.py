"""Test that training preprocesses each row once and limits memory use. All test data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.regression import RandomForestRegressor

from shelfloom.ml import training
from shelfloom.ml.candidates import build_pipeline, feature_vector
from shelfloom.ml.task import REGRESSION, Task
from shelfloom.operators.splits import is_held_out, cache_for_training
from shelfloom.sources.output import Output

UNITS_TASK = Task(
    name="units",
    kind=REGRESSION,
    keys=["id"],
    target="qty",
    features=["size", "price"],
    candidates=["forest", "boosted"],
    best_by="r2",
).with_budget(forest_trees=3, forest_depth=3, boosted_trees=2, boosted_depth=2)


@pytest.fixture
def examples(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 7 size", "id % 11 price", "id % 77 qty"
    )
    return df.withColumn("is_test", is_held_out(["id"]))


@pytest.fixture
def days(spark):
    return spark.range(80).selectExpr(
        "CASE WHEN id < 1 THEN 'X1' WHEN id < 6 THEN 'X2' ELSE 'X3' END product_id",
        "date_add(DATE'2025-01-01', int(id * 2)) order_day",
        "id * id % 23 + 1 qty",
    )


def test_estimators_fit_on_preassembled_training_vectors(spark, examples, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        fit_calls.append((df.columns, df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    training.train(replace(UNITS_TASK, candidates=["forest"]), examples, Output(spark))
    assert fit_calls == [
        (["qty", "features", "label"], examples.filter("is_test = 0").count())
    ]


def test_models_with_shared_feature_vectors_match_separate_pipelines(spark, examples):
    models = training.train(UNITS_TASK, examples, Output(spark)).models
    with cache_for_training(examples, ["id"], 500) as cached_df:
        train_df = cached_df.filter("is_test = 0").withColumn(
            "label", UNITS_TASK.label()
        )
        for candidate in UNITS_TASK.candidates:
            shared_predictions, separate_predictions = (
                dict(model.transform(examples).select("id", "prediction").collect())
                for model in (
                    models.pipeline(candidate),
                    build_pipeline(UNITS_TASK, candidate).fit(train_df),
                )
            )
            assert shared_predictions == separate_predictions


@pytest.mark.parametrize("gap", ["NULL", "'NaN'"])
def test_feature_vector_rejects_null_and_nan(spark, gap):
    df = spark.range(1).selectExpr("id size", f"id + double({gap}) price")
    with pytest.raises(SparkRuntimeException, match="null or NaN"):
        df.select(feature_vector(UNITS_TASK.features)).collect()


@pytest.mark.parametrize(("busy_rows", "most_at_once"), [(0, 1), (10_000, 2)])
def test_estimators_fit_sequentially_on_large_input(
    spark, examples, monkeypatch, busy_rows, most_at_once
):
    active_candidates = set()
    concurrency_levels = []
    original_fit = training.fit_pipeline

    def spy_fit(task, candidate, df):
        active_candidates.add(candidate)
        concurrency_levels.append(len(active_candidates))
        model = original_fit(task, candidate, df)
        active_candidates.remove(candidate)
        return model

    monkeypatch.setattr(training, "fit_pipeline", spy_fit)
    monkeypatch.setattr(training, "BUSY_ROWS_PER_CORE", busy_rows)
    training.train(UNITS_TASK, examples, Output(spark))
    assert len(concurrency_levels) == 2 and max(concurrency_levels) == most_at_once
