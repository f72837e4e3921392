"""Forecast each product's unit sales over its next 7, 14 and 30 selling days for stock planning."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import flag
from shelfloom.ml.daily_sales import CALENDAR, describe_days, hold_out_last_days
from shelfloom.ml.task import REGRESSION, Task
from shelfloom.ml.training import train
from shelfloom.operators.regression_metrics import error_metrics
from shelfloom.plans.products import daily
from shelfloom.sources.output import Output
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize, release, run_concurrently

_CODES = {f"{name}_code": name for name in ("season", "category", "subcategory")}


def horizon_task(horizon: int) -> Task:
    """Build the task that predicts the next ``horizon`` selling days from point-in-time features."""
    return Task(
        name=f"sales_next_{horizon}",
        kind=REGRESSION,
        keys=daily.PRODUCT_DAY,
        target=f"next_{horizon}",
        features=[
            *[*CALENDAR, *_CODES, "list_price"],
            *["qty", *daily.LAG_COLUMNS, *daily.TRAILING_COLUMNS],
        ],
        candidates=["forest"],
        best_by="r2",
        codes=_CODES,
        log_target=True,
        tuning={"forest": {"minInstancesPerNode": 20, "maxBins": 64}},
    )


def horizon_examples(daily_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add features and targets to daily sales that already have an ``is_test`` flag.

    ``learnable_<horizon>`` marks rows whose target window is complete and ends before the test days.
    """
    window = daily.product_series()
    trainable_flags = {
        f"learnable_{n}": F.lead("is_test", n).over(window) == 0 for n in daily.SPANS
    }
    is_latest = flag(F.lead("order_day").over(window).isNull())
    flagged = daily_sales.withColumns({**trainable_flags, "is_latest": is_latest})
    return describe_days(
        daily.with_forward_targets(daily.with_history(flagged)), catalog
    )


def forecast_horizon(
    examples: DataFrame, horizon: int, out: Output, **budget: int
) -> DataFrame:
    """Train and save the model for one horizon, and generate a forecast for every day.

    Without training data, falls back to extrapolating the mean of the last seven selling days.
    ``examples`` is read several times, so it should be materialised.
    """
    task = horizon_task(horizon)
    is_testable = (F.col("is_test") == 1) & F.col(task.target).isNotNull()
    eligible_examples = examples.filter(F.col(f"learnable_{horizon}") | is_testable)
    training = train(task, eligible_examples, out, stored=True, **budget)
    if training.profile["rows"] > training.profile["test_rows"]:
        forecasts = training.models.score(examples, "forecast_qty")
    else:
        forecasts = examples.withColumn("forecast_qty", horizon * F.col("avg_7"))
    return forecasts.select(
        *daily.PRODUCT_DAY,
        F.lit(horizon).alias("horizon"),
        F.col(task.target).alias("actual_qty"),
        *["is_test", "is_latest", "forecast_qty"],
    )


def horizon_errors(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per horizon over the test days with known actuals."""
    test_predictions = forecasts.filter(
        "is_test = 1 AND actual_qty IS NOT NULL"
    ).select(
        F.col("horizon").alias("predictor"),
        F.col("forecast_qty").alias("prediction"),
        F.col("actual_qty").cast("double").alias("target"),
        F.lit(1).alias("weight"),
    )
    return error_metrics(test_predictions).withColumnRenamed("predictor", "horizon")


def product_horizon_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **budget: int
) -> DataFrame:
    """Forecast each product's next 7, 14 and 30 selling days, and export its latest forecasts."""
    tables = Tables(spark, data_dir)
    out = Output(spark, out_dir)
    daily_sales = daily.sales_by_product_day(tables.dated_lines()).select(
        *daily.PRODUCT_DAY, "qty"
    )
    examples = materialize(
        horizon_examples(hold_out_last_days(daily_sales), tables.catalog())
    )
    forecast_jobs = [
        partial(forecast_horizon, examples, horizon, out, **budget)
        for horizon in daily.SPANS
    ]
    forecasts = materialize(
        reduce(DataFrame.union, run_concurrently(spark, *forecast_jobs))
    )
    release(examples)
    out.metrics("product_horizon_metrics", horizon_errors(forecasts))
    latest_forecasts = forecasts.filter("is_latest = 1").select(
        *daily.PRODUCT_DAY, "horizon", "forecast_qty"
    )
    out.csv("product_outlook", latest_forecasts.orderBy("product_id", "horizon"))
    return forecasts
