from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.llm import queries
from shelfloom.llm.arrays import sizes_to_offsets
from shelfloom.llm.block_max import BLOCK_SIZE, BlockMaxIndex, SparseRows
from shelfloom.llm.terms import STEM_LENGTHS
from shelfloom.llm.toxicity import (
    VotingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from shelfloom.llm.words import Words
from tests.llm.corpus import create_documents_df, generate_text, read_table_rows

# Invented words used as placeholders for insults.
TOXIC_WORDS = ["grobnak", "snarfle", "plutzig"]
TRAINING_ROWS = [
    (
        doc_id,
        f"{generate_text(doc_id, 40)} {TOXIC_WORDS[doc_id % 3] if doc_id % 5 == 0 else ''}",
    )
    for doc_id in range(300)
]
CORPUS = [*TRAINING_ROWS, TRAINING_ROWS[0], (400, None), (None, "no id")]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


def to_sparse_rows(matrix):
    row_ids, term_ids = np.nonzero(matrix)
    return SparseRows(
        sizes_to_offsets(np.count_nonzero(matrix, axis=1)),
        term_ids,
        matrix[row_ids, term_ids],
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (1, None), (2, 7), (None, 1), (999, 1), (400, 0)]
    docs_df = create_documents_df(spark, CORPUS, "label", "id")
    return fit_toxicity_model(docs_df, create_labels_df(spark, labels))


@pytest.mark.parametrize("levels", [2, 1000])
def test_block_max_search_matches_brute_force_and_skips_blocks(levels):
    rng = np.random.default_rng(levels)
    vectors, query_vectors = (
        rng.integers(1, levels, (count, 40)) * (rng.random((count, 40)) < 0.04) / 1024
        for count in (3000, 200)
    )
    vectors = vectors[np.argsort(vectors.argmax(axis=1))]
    top_k, num_scored_blocks = BlockMaxIndex(to_sparse_rows(vectors)).search(
        to_sparse_rows(query_vectors), 5
    )
    for exact_scores, top_ids, top_scores in zip(
        query_vectors @ vectors.T, top_k.candidates, top_k.scores
    ):
        expected_ids = [
            i
            for i in np.argsort(-exact_scores, kind="stable")[:5]
            if exact_scores[i] > 0
        ]
        assert top_ids[top_scores > 0].tolist() == expected_ids
        assert top_scores[top_scores > 0] == pytest.approx(exact_scores[expected_ids])
    assert num_scored_blocks < 0.3 * 200 * 3000 / BLOCK_SIZE


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    texts = [
        None,
        "",
        generate_text(777, 60),
        f"{generate_text(778, 60_000)} SNARFLES!",
        "grobnak",
        "grobnak",
    ]
    docs_df = create_documents_df(spark, enumerate(texts), "evidence", "score")
    rows = score_toxicity(docs_df, model).collect()
    assert [row.toxicity_score >= 0.5 for row in rows] == [False] * 3 + [True] * 3
    assert (
        rows[0].toxicity_score == rows[1].toxicity_score > 0 and rows[0].evidence == []
    )
    assert rows[4][1:] == rows[5][1:]
    assert len(rows[4].evidence) == 9
    assert {
        (neighbor.example_id % 15, neighbor.label) for neighbor in rows[4].evidence
    } == {(0, 1)}
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_evidence_matches_exact_top_k_by_tf_idf_cosine_similarity(model):
    def count_terms(text):
        words = (text or "").split()
        stems = [
            word[:size] for word in words for size in STEM_LENGTHS if len(word) >= size
        ]
        hashes = np.concatenate([Words(words).hashes(), ~Words(stems).hashes()]).view(
            np.int64
        )
        return Counter(
            term_hash if term_hash in model.space.hashes else "pool"
            for term_hash in hashes
        )

    doc_freqs = Counter(term for _, text in CORPUS for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(CORPUS)) / (1 + freq))
        for term, freq in doc_freqs.items()
    }

    def vectorize(text):
        counts = count_terms(text)
        weights = [
            counts[term] and (1 + math.log(counts[term])) * idf[term] for term in idf
        ]
        weights[list(idf).index("pool")] = math.sqrt(counts["pool"]) / 2
        return weights / np.linalg.norm(weights)

    text = f"plutzig {generate_text(500, 90)} grobnak plutzig"
    cosines = {
        doc_id: vectorize(text) @ vectorize(example_text)
        for doc_id, example_text in TRAINING_ROWS
    }
    (evidence,) = model.score(pa.array([text.encode()]))[1].to_pylist()
    similarities = [neighbor["similarity"] for neighbor in evidence]
    assert similarities == pytest.approx(sorted(cosines.values(), reverse=True)[:9])
    assert similarities == pytest.approx(
        [cosines[neighbor["example_id"]] for neighbor in evidence]
    )


@pytest.mark.parametrize("rows", [[], TRAINING_ROWS[1:4]])
def test_scores_are_zero_without_toxic_examples(spark, rows):
    labels_df = create_labels_df(spark, [(doc_id, 0) for doc_id, _ in rows])
    negative_only_model = fit_toxicity_model(
        create_documents_df(spark, rows), labels_df, voting=VotingConfig(max_examples=2)
    )
    scored_df = score_toxicity(
        create_documents_df(spark, TRAINING_ROWS[:2]), negative_only_model
    )
    assert [row.toxicity_score for row in scored_df.collect()] == [0, 0]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    assert not held_out_ids & {
        neighbor.example_id for row in rows for neighbor in row.evidence
    }

    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_score = np.array([(labels[row.doc_id], row.score) for row in eval_rows]).T
    assert np.mean(y_true == (y_score >= 0.5)) >= 0.93
    assert np.mean((y_true - y_score) ** 2) < 0.6 * y_true.var()
