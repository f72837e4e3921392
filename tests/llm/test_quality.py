from __future__ import annotations

import zlib

import numpy as np
import pytest

from shelfloom.llm import queries
from shelfloom.llm.boosting import BoostingConfig, fit_forest
from shelfloom.llm.quality import fit_quality_model, score_quality
from shelfloom.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import create_documents_df, generate_text, read_table_rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats = text_statistics(["", "Go go go.\n\nGo go go.\nAbcdef 12 #"])
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, stats)) == pytest.approx(
        {
            "characters": 32,
            "letter_share": 18 / 32,
            "upper_case_share": 3 / 32,
            "digit_share": 2 / 32,
            "white_space_share": 9 / 32,
            "sentence_mark_share": 2 / 32,
            "symbol_share": 1 / 32,
            "words": 8,
            "mean_word_length": 20 / 8,
            "short_word_share": 7 / 8,
            "distinct_word_share": 3 / 8,
            "top_word_share": 6 / 8,
            "distinct_pair_share": 3 / 7,
            "top_pair_share": 5 / 7,
            "distinct_phrase_share": 3 / 4,
            "lines": 3,
            "mean_line_length": 29 / 3,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def test_forest_learns_feature_interaction_and_matches_row_wise_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.5)).astype(float)
    forest = fit_forest(rows[:2500], labels[:2500], BoostingConfig(trees=30, depth=3))
    scores = forest.probabilities(rows[2500:])
    assert np.mean((scores > 0.5) == labels[2500:]) > 0.97

    def predict_row(row):
        logit = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + np.exp(-logit))

    assert scores == pytest.approx([predict_row(row) for row in rows[2500:]])


def test_edge_case_documents_are_scored_on_full_text(spark):
    train_rows = [
        (doc_id, generate_text(doc_id, 30 + doc_id) + " $$$" * 60 * (doc_id % 2))
        for doc_id in range(80)
    ]
    labels = [
        *[(doc_id, 1 - doc_id % 2) for doc_id in range(80)],
        (0, 1),
        (1, None),
        (None, 0),
        (500, 1),
    ]
    docs = create_documents_df(
        spark, [*train_rows, train_rows[0], (None, None)], "label", "words"
    )
    model = fit_quality_model(docs, create_labels_df(spark, labels), max_examples=60)

    texts = [
        None,
        "",
        generate_text(99, 50),
        generate_text(99, 50),
        generate_text(98, 30_000) + " $$$" * 60_000,
    ]
    scored = score_quality(
        create_documents_df(spark, enumerate(texts), "quality_score"), model
    )
    scores = [row.quality_score for row in scored.collect()]
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[2] == scores[3] > 0.9 > 0.1 > scores[4]


def test_empty_tables(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        score_quality(create_documents_df(spark, [(1, "text")]), model)
        .first()
        .quality_score
        == 0.5
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_classifies_held_out_sample_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        test_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in test_rows)
            >= 0.85 * len(test_rows)
            > 0
        )
