"""TF-IDF vectors over the terms associated with a label.

A few offensive words make a long text toxic, and cosine similarity over all its words would dilute
that signal. The vocabulary is therefore selected by a likelihood-ratio test against the labels
(Yang and Pedersen: A Comparative Study on Feature Selection in Text Categorization, 1997). Terms
are words and word prefixes, so inflected forms match. Out-of-vocabulary (OOV) terms are pooled into
one final term, so the similarity still distinguishes one match in a long text from many in a short
one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.arrays import parent_indices
from shelfloom.llm.block_max import SparseRows
from shelfloom.llm.tasks import Batches, decoded, map_batches, slice_batches
from shelfloom.llm.words import Words

STEM_LENGTHS = (4, 6)

# The pooled OOV term has the same norm as if each occurrence were a distinct term of this weight.
_POOLED_WEIGHT = 0.5


@dataclass(frozen=True)
class TermSpace:
    """The vocabulary's term hashes and their inverse document frequencies."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized (1 + ln tf) * idf vectors, empty for texts with no known term."""
        docs, terms, counts = _count_terms(texts, self.hashes)
        has_vocab_term = np.isin(docs, docs[terms < len(self.hashes)])
        docs = docs[has_vocab_term]
        terms = terms[has_vocab_term]
        counts = counts[has_vocab_term]
        weights = _POOLED_WEIGHT * np.sqrt(counts)
        in_vocab = terms < len(self.hashes)
        weights[in_vocab] = (1 + np.log(counts[in_vocab])) * self.idf[terms[in_vocab]]
        norms = np.sqrt(np.bincount(docs, weights**2))
        offsets = np.searchsorted(docs, np.arange(len(texts) + 1))
        return SparseRows(offsets, terms, weights / norms[docs])


def select_terms(
    examples: DataFrame, min_evidence: float, min_positive_rate: float, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with label 1 by the G-test.

    The G statistic must exceed the Bayesian information criterion penalty, the log of the example
    count, by ``min_evidence``. Terms that occur in only one example are excluded.
    """
    total, positives = examples.agg(
        F.count("label"), F.coalesce(F.sum("label"), F.lit(0))
    ).first()
    counts_df = map_batches(
        examples.select("text", "label"),
        _count_by_label,
        "term bigint, docs double, hits double",
    )
    doc_freq, pos_freq = F.col("docs"), F.col("hits")
    g_statistic = 2 * (
        _log_likelihood(pos_freq, doc_freq)
        + _log_likelihood(positives - pos_freq, total - doc_freq)
        - _log_likelihood(F.lit(positives), F.lit(total))
    )
    selected_df = (
        counts_df.groupBy("term")
        .agg(F.sum("docs").alias("docs"), F.sum("hits").alias("hits"))
        .where(
            (pos_freq * total > doc_freq * positives)
            & (pos_freq > min_positive_rate * doc_freq)
        )
        .where((doc_freq > 1) & (g_statistic >= F.log(F.lit(total)) + min_evidence))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(selected_df.toArrow()["term"].to_numpy())


def fit_idf(texts: DataFrame, hashes: np.ndarray) -> TermSpace:
    """Compute each term's smoothed inverse document frequency over all texts."""

    def count_doc_freqs(batches: Batches) -> Batches:
        # The last element holds the total document count.
        totals = np.zeros(len(hashes) + 1, np.int64)
        for batch in slice_batches(batches):
            _, terms, _ = _count_terms(batch[0], hashes)
            totals[:-1] += np.bincount(terms, minlength=len(totals))[:-1]
            totals[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "docs": totals[totals > 0]}
        )

    counts_df = (
        map_batches(texts, count_doc_freqs, "term bigint, docs bigint")
        .groupBy("term")
        .sum("docs")
    )
    terms, doc_freqs = (column.to_numpy() for column in counts_df.toArrow().columns)
    totals = np.bincount(terms, doc_freqs, len(hashes) + 1)
    return TermSpace(hashes, 1 + np.log((1 + totals[-1]) / (1 + totals[:-1])))


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term hash of every term occurrence."""
    words = Words(decoded(texts))
    doc_indices = parent_indices(words.offsets)
    docs, hashes = [doc_indices], [words.hashes()]
    for length in STEM_LENGTHS:
        eligible = np.flatnonzero(words.ends - words.starts >= length)
        docs.append(doc_indices[eligible])
        # Invert the hash so a prefix does not collide with a whole word of the same spelling.
        hashes.append(
            ~words.hash_stretches(
                words.starts[eligible], words.starts[eligible] + length
            )
        )
    return np.concatenate(docs), np.concatenate(hashes).view(np.int64)


def _count_terms(
    texts: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (document, term) pairs and their counts, pooling OOV terms."""
    docs, hashes = _occurrences(texts)
    terms = pd.Index(vocab).get_indexer(hashes)
    terms[terms < 0] = len(vocab)
    pairs, counts = np.unique(docs << 32 | terms, return_counts=True)
    return *np.divmod(pairs, 2**32), counts


def _count_by_label(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        docs, hashes = _occurrences(batch["text"])
        terms, unique_hashes = pd.factorize(hashes)
        docs, terms = np.divmod(pd.unique(docs << 32 | terms), 2**32)
        counts = np.ones(len(docs)), batch["label"].to_numpy()[docs]
        sums = [np.bincount(terms, weights).astype(float) for weights in counts]
        yield pa.record_batch([unique_hashes, *sums], ["term", "docs", "hits"])


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    success_term, failure_term = (
        F.when(count > 0, count * F.log(count / trials)).otherwise(0)
        for count in (successes, trials - successes)
    )
    return F.when(trials > 0, success_term + failure_term).otherwise(0)
