"""k-nearest-neighbour toxicity scoring, with the labelled neighbours returned as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors (see ``terms``), and a
block-max index finds the nearest examples. Their similarity-weighted vote is converted to a
probability by Platt scaling, fitted on the examples' leave-one-out votes.

The model's size is bounded by its config, so it is broadcast and the corpus is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.arrays import from_lists, sizes_to_offsets, parent_indices, to_lists
from shelfloom.llm.block_max import BlockMaxIndex, SparseRows
from shelfloom.llm.examples import sample_labelled_examples, sigmoid
from shelfloom.llm.tasks import unique_column_name, utf8, with_computed_columns
from shelfloom.llm.terms import TermSpace, select_terms, fit_idf
from shelfloom.workspace import materialize

THRESHOLD = 0.5

# Prior weight for the non-toxic class, so that a few distant neighbours cannot flag a text.
_NON_TOXIC_PRIOR_WEIGHT = 0.5
_QUERY_BATCH_SIZE = 1024
_NEWTON_STEPS = 50
_SCORE_SCHEMA = (
    "toxicity_score double, "
    "evidence array<struct<example_id: bigint, similarity: double, label: double>>"
)


@dataclass(frozen=True)
class VotingConfig:
    """Hyperparameters of the toxicity model.

    Attributes:
        neighbours: Number of nearest neighbours that vote.
        max_examples: Maximum number of labelled documents to fit on.
        max_terms: Maximum vocabulary size.
        min_evidence: Margin by which a term's G statistic must exceed the BIC penalty. Values far
            below the default admit terms that a few toxic examples share by chance.
        min_toxic_share: Exclusive lower bound on the toxic fraction of a term's examples.
    """

    neighbours: int = 9
    max_examples: int = 50_000
    max_terms: int = 4096
    min_evidence: float = 6.0
    min_toxic_share: float = 0.5


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    voting: VotingConfig = VotingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the model on labelled documents with integer ids. IDF is computed over all ``docs``.

    Null labels and labels with no matching document are ignored, and duplicate texts count once.
    If there are no toxic examples, the model scores every text as 0.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, voting.max_examples, id_col, text_col
    )
    examples = materialize(examples)
    hashes = select_terms(
        examples, voting.min_evidence, voting.min_toxic_share, voting.max_terms
    )
    space = fit_idf(docs.select(utf8(text_col).alias("text")), hashes)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows = space.vectors(texts)
        return [
            to_lists(rows.terms, rows.offsets),
            to_lists(rows.weights, rows.offsets),
        ]

    schema = "terms array<bigint>, weights array<double>"
    vectors_df = with_computed_columns(examples, vectorize, schema, F.col("text"))
    table = vectors_df.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    (terms, offsets), (weights, _) = (
        from_lists(table[name].combine_chunks()) for name in ("terms", "weights")
    )
    ids = table["id"].to_numpy().astype(np.int64)
    targets = table["label"].to_numpy()
    return ToxicityModel(
        space, SparseRows(offsets, terms, weights), ids, targets, voting.neighbours
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``evidence`` (the voting neighbours, nearest first).

    Existing columns with these names are replaced. The score depends only on the full text, so
    duplicate rows get the same score; ties between neighbours are broken deterministically by
    their texts. A text with no vocabulary term, including a null or empty one, gets no evidence
    and the same baseline score as such training examples. Empty input gives empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, lambda texts: model_bc.value.score(texts), _SCORE_SCHEMA, utf8(text_col)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, adding no columns."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_col = unique_column_name(docs, "score")
    scored_df = with_computed_columns(
        docs,
        lambda texts: model_bc.value.score(texts)[:1],
        f"{score_col} double",
        utf8(text_col),
    )
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


class ToxicityModel:
    """A calibrated k-nearest-neighbour classifier over an index of labelled examples."""

    def __init__(
        self,
        space: TermSpace,
        vectors: SparseRows,
        ids: np.ndarray,
        labels: np.ndarray,
        neighbours: int,
    ) -> None:
        order = _order_by_top_term(vectors)
        self.space, self.neighbours = space, neighbours
        self._index = BlockMaxIndex(vectors.take(order))
        self._ids = ids[order]
        self._labels = labels[order]

        votes = np.zeros(len(labels))
        votes[order] = self._left_out_votes(vectors.take(order))
        self._intercept, self._slope = _calibrate(votes, labels)

    def score(self, texts: pa.Array) -> list:
        """Return the toxicity probability and the evidence for each text."""
        indices, similarities = self._nearest(
            self.space.vectors(texts), self.neighbours
        )
        votes = self._votes(indices, similarities)
        is_match = similarities > 0
        fields = (
            self._ids[indices[is_match]],
            similarities[is_match],
            self._labels[indices[is_match]],
        )
        evidence = pa.StructArray.from_arrays(
            fields, ["example_id", "similarity", "label"]
        )
        offsets = sizes_to_offsets(is_match.sum(axis=1))
        return [
            sigmoid(self._intercept + self._slope * votes),
            to_lists(evidence, offsets),
        ]

    def _nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k example indices and cosine similarities (0 in unused slots)."""
        indices = np.zeros((len(queries), k), np.int64)
        similarities = np.zeros(indices.shape)
        non_empty = np.flatnonzero(np.diff(queries.offsets))
        for start in range(0, len(non_empty), _QUERY_BATCH_SIZE):
            batch = non_empty[start : start + _QUERY_BATCH_SIZE]
            top_k, _ = self._index.search(queries.take(batch), k)
            indices[batch], similarities[batch] = top_k.candidates, np.maximum(
                top_k.scores, 0
            )
        return indices, similarities

    def _left_out_votes(self, vectors: SparseRows) -> np.ndarray:
        """Return the leave-one-out vote for each indexed example."""
        indices, similarities = self._nearest(vectors, self.neighbours + 1)
        is_excluded = indices == np.arange(len(vectors))[:, None]
        is_excluded[:, -1] = ~is_excluded[:, :-1].any(axis=1)
        return self._votes(indices, np.where(is_excluded, 0, similarities))

    def _votes(self, indices: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the toxic fraction of the vote, weighting neighbours by squared similarity."""
        weights = similarities**2
        labels = np.zeros(indices.shape)
        labels[weights > 0] = self._labels[indices[weights > 0]]
        return (weights * labels).sum(axis=1) / (
            weights.sum(axis=1) + _NON_TOXIC_PRIOR_WEIGHT
        )


def _order_by_top_term(vectors: SparseRows) -> np.ndarray:
    """Return the indices of non-empty vectors, sorted by top vocabulary term, then pooled weight.

    This order keeps the block-max bounds tight.
    """
    non_empty = np.flatnonzero(np.diff(vectors.offsets))
    oov_indices = vectors.offsets[non_empty + 1] - 1
    vocab_weights = vectors.weights.copy()
    vocab_weights[oov_indices] = 0
    top_indices = np.lexsort((-vocab_weights, parent_indices(vectors.offsets)))[
        vectors.offsets[non_empty]
    ]
    return non_empty[
        np.lexsort((vectors.weights[oov_indices], vectors.terms[top_indices]))
    ]


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to smoothed labels and return its intercept and slope (Platt, 1999)."""
    num_toxic = labels.sum()
    num_clean = (1 - labels).sum()
    if num_toxic == 0:
        return -np.inf, 0.0
    targets = labels * (num_toxic + 1) / (num_toxic + 2) + (1 - labels) / (
        num_clean + 2
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        coefs -= step / max(np.abs(step).max(), 1)
    return float(coefs[0]), float(coefs[1])
