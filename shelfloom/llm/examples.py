"""Labelled training examples for text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.tasks import utf8


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``limit`` distinct texts as bytes, each with its minimum ``id`` and ``label``.

    Labels are sampled by a hash of their ids, so the sample is deterministic. It is small enough
    to broadcast, which avoids shuffling the corpus. Labels other than 0 and 1 are ignored. Texts
    labelled more than once are deduplicated and given the mean label, so that a large group of
    duplicates cannot dominate training.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    return (
        docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.min("id").alias("id"), F.avg("label").alias("label"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
