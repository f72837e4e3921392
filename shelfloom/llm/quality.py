"""A quality classifier: histogram gradient-boosted trees over document statistics.

Spark computes statistics for a bounded sample of labelled texts, which are used to train the trees.
The model is broadcast as a few small arrays, and scoring is a single scan without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfloom.llm.boosting import BoostingConfig, FlatForest, fit_forest
from shelfloom.llm.examples import sample_labelled_examples
from shelfloom.llm.tasks import decoded, utf8, with_computed_columns
from shelfloom.llm.text_statistics import STATISTICS, text_statistics

MAX_EXAMPLES = 50_000


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a column for each of ``STATISTICS``; all are 0 for a null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_computed_columns(
        docs,
        lambda texts: list(text_statistics(decoded(texts)).T),
        schema,
        utf8(text_col),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FlatForest:
    """Train a classifier on at most ``max_examples`` documents with 0/1 labels.

    Null labels and labels without a matching document are ignored, and texts are deduplicated.
    With no training examples, the model scores every document 0.5.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    arrow_table = with_statistics(examples).select("label", *STATISTICS).toArrow()
    train_data = np.column_stack([column.to_numpy() for column in arrow_table.columns])
    # Sort the rows so that floating-point sums, and hence the trees, do not depend on partitioning.
    train_data = train_data[np.lexsort(train_data.T)]
    return fit_forest(train_data[:, 1:], train_data[:, 0], config)


def score_quality(
    docs: DataFrame, model: FlatForest, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``quality_score`` column, the predicted probability of label 1.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as empty text, whose statistics are all 0. An empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model_bc.value.probabilities(text_statistics(decoded(texts)))]

    return with_computed_columns(
        docs, score_batch, "quality_score double", utf8(text_col)
    )
