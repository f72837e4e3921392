"""Order payment prediction: features, classifiers and the payment reminder queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import clip_lower, flag
from shelfloom.functions.bands import ORDER_VALUE_BANDS, Bands
from shelfloom.functions.dates import is_weekend
from shelfloom.ml.candidates import REGULARIZED_TREE_PARAMS
from shelfloom.ml.store import SavedModels
from shelfloom.ml.task import BINARY, Task
from shelfloom.ml.training import (
    encode_in_sample,
    load_or_train,
    train,
    with_predicted_label,
)
from shelfloom.operators.dedup import first_per_key
from shelfloom.operators.ordering import with_row_number
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

# Six time-of-day buckets, defined by their start hours.
DAY_PARTS = Bands(
    (6, 12, 14, 18, 22),
    ("凌晨", "上午", "午间", "下午", "晚间", "深夜"),
    upper_included=False,
)

PAYMENT = Task(
    name="payment",
    kind=BINARY,
    keys=[ROW_NO],
    target="is_paid",
    features="""
        gross gross_band order_hour is_weekend province_code band_part_pay_rate province_pay_rate
    """.split(),
    candidates=["logistic", "forest", "boosted", "neural"],
    best_by="auc",
    codes={"province_code": "province"},
    rates={
        "band_part_pay_rate": ["gross_band", "day_part"],
        "province_pay_rate": ["province"],
    },
    unseen_rate=0.5,
    tuning=REGULARIZED_TREE_PARAMS,
)


def build_payment_examples(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Build examples from orders with a creation time, labelled as paid if ``paid_at`` is set."""
    return orders.filter(F.col("created_at").isNotNull()).select(
        ROW_NO,
        *extra_cols,
        flag(F.col("paid_at").isNotNull()).alias("is_paid"),
        "gross",
        ORDER_VALUE_BANDS.index("gross").alias("gross_band"),
        F.hour("created_at").alias("order_hour"),
        is_weekend("created_at").alias("is_weekend"),
        DAY_PARTS.label(F.hour("created_at")).alias("day_part"),
        "province",
    )


def build_reminder_queue(orders: DataFrame, models: SavedModels) -> DataFrame:
    """Rank unpaid orders by value times payment probability, using each order's first record."""
    deduplicated = first_per_key(orders.dropna(subset="order_id"), ["order_id"], ROW_NO)
    unpaid = deduplicated.filter(F.col("paid_at").isNull() & (F.col("paid") <= 0))
    # The model was trained on raw amounts, so clip them only after scoring.
    scored = models.score(
        build_payment_examples(unpaid, "order_id", "created_at"), "probability"
    )
    reminders = format_output(
        scored.withColumns(
            {"gross": clip_lower("gross", 0), "model_name": F.lit(models.best)}
        ),
        "order_id row_no gross province created_at model_name probability",
    ).withColumn("expected_amount", F.col("probability") * F.col("gross"))
    return with_row_number(
        materialize(reminders), [F.desc("expected_amount"), ROW_NO], "queue_rank"
    )


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment label and features, with pay rates by value, time of day and province."""
    examples = build_payment_examples(Tables(spark, data_dir).located_orders())
    return format_output(
        encode_in_sample(PAYMENT, examples),
        """row_no is_paid gross gross_band order_hour is_weekend day_part band_part_pay_rate
        province province_code province_pay_rate""",
    )


def payment_model_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **budget: int
) -> DataFrame:
    """Train and compare payment classifiers, and return the best model's prediction per order."""
    examples = build_payment_examples(Tables(spark, data_dir).located_orders())
    training_run = train(PAYMENT, examples, Output(spark, out_dir), **budget)
    return with_predicted_label(training_run.predictions("probability"))


def payment_reminder_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all unpaid orders with the saved payment model, and export them in reminder order."""
    orders = Tables(spark, data_dir).located_orders()
    out = Output(spark, out_dir)
    models = load_or_train(
        PAYMENT, lambda: build_payment_examples(orders), out, model_dir
    )
    queue = build_reminder_queue(orders, models)
    out.csv("payment_reminder_queue", queue.orderBy("queue_rank"))
    return queue
