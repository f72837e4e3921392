"""Identify refund risk drivers using logistic regression on standardised features."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import clip_lower, safe_divide
from shelfloom.ml.refunds import RISK_ACTIONS, RISK_LEVELS, refund_examples, with_timing
from shelfloom.ml.scaling import ScalingParams
from shelfloom.ml.training import DECISION_THRESHOLD, balanced_class_weight
from shelfloom.operators.classification_metrics import (
    binary_metrics,
    compute_roc_points,
    count_labels_by_threshold,
)
from shelfloom.operators.joins import join_lookup
from shelfloom.operators.splits import cache_for_training, split_stratified
from shelfloom.operators.summaries import create_literal_df
from shelfloom.sources import order_files, schemas
from shelfloom.sources.files import StoragePath
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize, run_concurrently

LABEL = "is_refunded"
FACTORS = ("gross", "order_hour", "is_weekend", "delay_hours", "province_risk")
HOLDOUT_FRACTION = 0.3
DEFAULT_PROVINCE_RISK = 0.2

MODEL_PATH = "models/refund_factors"
SCORED_SCHEMA = """
    upload_id bigint, record_no int, order_id string, gross double, order_hour int, is_weekend int,
    delay_hours double, probability double, risk_level string, action string"""


def build_risk_factors(orders: DataFrame) -> DataFrame:
    """Build the label and the five risk factors for paid orders that have a creation time."""
    dated_orders = materialize(
        orders.filter(F.col("created_at").isNotNull()).drop("order_id", "address")
    )
    refund_rate = safe_divide(
        F.count_if(F.col("refund") > 0), F.count_if(F.col("paid") > 0)
    )
    province_rates = materialize(
        dated_orders.groupBy("province").agg(refund_rate.alias("province_risk"))
    )
    examples = refund_examples(dated_orders).withColumn(
        "delay_hours", clip_lower("delay_hours", 0.0)
    )
    return join_lookup(examples, province_rates, ["province"]).select(
        ROW_NO, LABEL, *FACTORS
    )


def fit_balanced_logistic(
    rows: DataFrame,
) -> tuple[ScalingParams, LogisticRegressionModel] | None:
    """Fit a class-balanced, L2-regularised logistic model. Return None if a class is missing."""
    class_counts = dict(rows.groupBy(LABEL).count().collect())
    if len(class_counts) < 2:
        return None
    num_rows = sum(class_counts.values())
    scaling = ScalingParams.fit(rows, FACTORS)
    weight = balanced_class_weight(F.col(LABEL), class_counts[0], class_counts[1])
    vectors = _with_features(rows, scaling).withColumn("weight", weight)
    # Spark halves the penalty and averages the loss, hence 2 / num_rows.
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=2 / num_rows,
        standardization=False,
        tol=1e-11,
    )
    with cache_for_training(vectors, [ROW_NO], num_rows) as cached_df:
        return scaling, estimator.fit(cached_df)


def evaluate_on_holdout(rows: DataFrame) -> dict:
    """Fit the model on a stratified training split and return its metrics on the holdout set."""
    split_df = materialize(split_stratified(rows, [ROW_NO], LABEL, HOLDOUT_FRACTION))
    fitted = fit_balanced_logistic(split_df.filter(F.col("is_test") == 0))
    if fitted is None:
        return {}
    scaling, model = fitted
    test_df = _with_features(split_df.filter(F.col("is_test") == 1), scaling)
    scores = {"logistic": vector_to_array(F.col("probability"))[1]}
    roc_points = compute_roc_points(
        count_labels_by_threshold(model.transform(test_df), LABEL, scores)
    )
    return collect_metrics(
        binary_metrics(roc_points, scores, F.col("threshold") > DECISION_THRESHOLD)
    )


def _with_features(rows: DataFrame, scaling: ScalingParams) -> DataFrame:
    return rows.select(
        ROW_NO, LABEL, array_to_vector(scaling.apply()).alias("features")
    )


@dataclass(frozen=True)
class FactorModel:
    """Fitted model parameters: per-factor scaling and coefficients, plus the intercept."""

    scaling: dict[str, dict[str, float]]
    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def train(cls, rows: DataFrame, model_dir: str) -> FactorModel | None:
        """Fit the model and save it to ``model_dir``. Return None if a class is missing."""
        fitted = fit_balanced_logistic(rows)
        if fitted is None:
            return None
        scaling, lr_model = fitted
        coefficients = dict(zip(FACTORS, lr_model.coefficients.tolist()))
        model = cls(scaling.coordinates, coefficients, lr_model.intercept)
        _model_file(rows.sparkSession, model_dir).write_json(asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FactorModel:
        return cls(**_model_file(spark, model_dir).read_json())

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``probability``, ``risk_level`` and ``action``, using the default province risk."""
        factors = ScalingParams(self.scaling).apply()
        terms = [
            factors[i] * self.coefficients[name] for i, name in enumerate(self.scaling)
        ]
        return (
            orders.withColumn("province_risk", F.lit(DEFAULT_PROVINCE_RISK))
            .withColumn(
                "probability", 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
            )
            .withColumn("risk_level", RISK_LEVELS.label("probability"))
            .withColumn("action", RISK_ACTIONS.label("probability"))
            .drop("province_risk")
        )


def _model_file(spark: SparkSession, model_dir: str) -> StoragePath:
    return StoragePath(spark, f"{model_dir}/model.json")


def score_order(
    spark: SparkSession,
    model_dir: str,
    gross: float,
    order_hour: int,
    is_weekend: bool,
    delay_hours: float,
) -> dict:
    """Return the refund probability, risk level and action for one order, using the saved model."""
    order = create_literal_df(
        spark,
        [(float(gross), order_hour, int(is_weekend), max(float(delay_hours), 0.0))],
        "gross double, order_hour int, is_weekend int, delay_hours double",
    )
    return collect_metrics(FactorModel.load(spark, model_dir).score(order))


def refund_driver_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the refund risk model, report holdout metrics and return its signed coefficients."""
    out = Output(spark, out_dir)
    examples = build_risk_factors(Tables(spark, data_dir).located_orders())
    model, metrics = run_concurrently(
        spark,
        lambda: FactorModel.train(examples, out.path(MODEL_PATH)),
        lambda: evaluate_on_holdout(examples),
    )
    out.figures("refund_factor_model", metrics)
    coefficients = (
        [*model.coefficients.items(), ("intercept", model.intercept)] if model else []
    )
    return create_literal_df(spark, coefficients, "feature string, coefficient double")


def refund_factor_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the uploaded orders with the five-factor model and recommend an action for each.

    Loads the model from ``model_dir`` if set. Otherwise uses the model in the output directory,
    training it first if it does not exist. Returns an empty DataFrame if training is impossible
    because all or none of the historical orders were refunded.
    """
    tables = Tables(spark, data_dir)
    model_path = model_dir or Output(spark, out_dir).path(MODEL_PATH)
    if model_dir or _model_file(spark, model_path).exists():
        model = FactorModel.load(spark, model_path)
    else:
        model = FactorModel.train(
            build_risk_factors(tables.located_orders()), model_path
        )
    empty_df = create_literal_df(spark, [], SCORED_SCHEMA)
    records = with_timing(order_files.read_records(tables.raw(schemas.ORDER_UPLOADS)))
    return (
        format_output(model.score(records).select(empty_df.columns))
        if model
        else empty_df
    )
