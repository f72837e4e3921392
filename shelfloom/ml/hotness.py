"""Train hotness classifiers on product sales profiles and use them to label inventory items."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.bands import Bands, map_values
from shelfloom.ml.store import SavedModels
from shelfloom.ml.task import ORDINAL, Task
from shelfloom.ml.training import load_or_train, train
from shelfloom.operators.joins import join_lookup
from shelfloom.operators.quantiles import quartiles
from shelfloom.plans.inventory.adjustment import (
    plan_adjustments,
    classify_hotness_by_quartiles,
)
from shelfloom.plans.inventory.items import read_items
from shelfloom.plans.products.hotness import (
    HOT,
    NORMAL,
    SLOW,
    STOCKING_ADVICE,
    profile_products,
)
from shelfloom.sources.output import Output, format_output
from shelfloom.sources.tables import Tables

logger = logging.getLogger(__name__)

SALES_FEATURES = """
    total_qty avg_qty line_count total_amount avg_amount provinces customers qty_30 qty_60 qty_90
    idle_days trend
""".split()

HOTNESS = Task(
    name="hotness",
    kind=ORDINAL,
    keys=["product_id"],
    target="hotness",
    features=[*SALES_FEATURES, "category_code", "subcategory_code"],
    candidates=["logistic", "forest", "boosted"],
    best_by="accuracy",
    codes={"category_code": "category", "subcategory_code": "subcategory"},
    levels=[SLOW, NORMAL, HOT],
    tuning={"forest": {"featureSubsetStrategy": "0.5"}, "boosted": {"maxIter": 5}},
)


def label_items(
    items: DataFrame, profiles: DataFrame, models: SavedModels | None
) -> DataFrame:
    """Add ``rule_hotness`` (quartile rule), ``hotness`` and ``labelled_by`` (the label's source).

    The model labels items that have a sales profile. Marketplace listings only have units sold:
    they are hot at or above the upper quartile of units across all items, and slow below the median.
    """
    rule_labelled = classify_hotness_by_quartiles(items).withColumnRenamed(
        "hotness", "rule_hotness"
    )
    if models is None:
        return rule_labelled.withColumns(
            {"hotness": F.col("rule_hotness"), "labelled_by": F.lit("rule")}
        )
    (qty_quartiles,) = quartiles(rule_labelled, ["total_qty"])
    fallback_label = Bands(
        qty_quartiles.cuts[1:], (SLOW, NORMAL, HOT), upper_included=False
    ).label("total_qty")
    predictions = models.score(profiles, "learnt").select("product_id", "learnt")
    label_source = F.when(F.col("learnt").isNull(), "units_rule").otherwise(models.best)
    return join_lookup(rule_labelled, predictions, ["product_id"]).withColumns(
        {"hotness": F.coalesce("learnt", fallback_label), "labelled_by": label_source}
    )


def load_if_usable(spark: SparkSession, model_dir: str) -> SavedModels | None:
    """Load the saved models, or return None if they are missing or corrupt."""
    try:
        models = SavedModels.load(spark, model_dir)
        models.pipeline(models.best)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as exc:
        logger.warning(
            "Using the quartile rule, as the hotness model does not load: %s", exc
        )
        return None
    return models


def hotness_model_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **budget: int
) -> DataFrame:
    """Train and compare hotness classifiers, and return the best model's prediction per product."""
    tables = Tables(spark, data_dir)
    profiles = profile_products(tables.dated_lines(), tables.catalog())
    training = train(HOTNESS, profiles, Output(spark, out_dir), **budget)
    return training.predictions("predicted")


def inventory_hotness_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Label all inventory items with the saved hotness model, and derive the action for each.

    Marketplace listings are labelled by units sold. If the model fails to load, all items fall back
    to the quartile rule. ``labelled_by`` records which method was used.
    """
    tables = Tables(spark, data_dir)
    profiles = profile_products(tables.dated_lines(), tables.catalog())
    if model_dir is None:
        model_dir = load_or_train(
            HOTNESS, lambda: profiles, Output(spark, out_dir)
        ).folder
    labelled = label_items(
        read_items(spark, data_dir), profiles, load_if_usable(spark, model_dir)
    )
    return format_output(
        plan_adjustments(labelled).withColumn(
            "advice", map_values("hotness", STOCKING_ADVICE)
        ),
        "product_id channel total_qty stock hotness labelled_by rule_hotness advice health action",
    )
