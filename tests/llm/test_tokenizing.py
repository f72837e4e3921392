from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfloom.llm import lattice, queries
from shelfloom.llm.pieces import read_model, text_pieces
from shelfloom.llm.segmentation import (
    Encoder,
    decode_pieces,
    piece_log_probabilities,
    sample_pieces,
)
from shelfloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import create_documents_df, generate_text, read_table_rows

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "  two  spaces ",
        " " * 99,
        "a\r\n\tb;\r",
        "<s> </s> <unk> <0x41>",
    ],
    *[
        "▁a ▁▁ b▁",
        "ﬁ é\0 𝔘 👩‍🔬 梦龘",
        "1234567.89",
        "ab" * 3000,
        generate_text(1, 50_000),
    ],
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no key"),
    (50, "once more"),
    (50, "once more"),
]

_FRAGMENTS = st.sampled_from(
    [" ", "  ", "▁", "\n", "\r", "the", "ing", "<s>", "==", "0"]
)
TEXTS = st.lists(
    st.lists(_FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_model(), alpha=0.1)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_model())


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_token_counts_match_sentencepiece(library, counter, texts):
    assert counter.count(to_binary_array(texts))[0].tolist() == list(
        map(len, library.encode(texts))
    )


def test_edge_case_token_counts_match_sentencepiece(spark, library):
    rows = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS, "n_tokens", "computed")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row.n_shortcut_tokens <= row.n_tokens == len(library.encode(row.text or ""))
        )
        assert row.computed == "computed"


def test_only_verified_pre_tokens_skip_bpe_merges(counter):
    token_counts, shortcut_counts = counter.count(
        to_binary_array(["the house is red", "the housered"])
    )
    assert (token_counts[0], shortcut_counts.tolist()) == (4, [4, 1])


def test_sample_document_token_counts_match_sentencepiece(spark, medium_dir, library):
    counts_df = queries.document_token_counts(spark, medium_dir).drop(
        "n_shortcut_tokens"
    )
    assert sorted(counts_df.collect()) == sorted(
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
        for count in [len(library.encode(text))]
    )


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_encode_decode_round_trip(library, encoder, texts):
    encoded = encoder.encode(
        to_binary_array(texts), np.arange(len(texts), dtype=np.uint64)
    )
    assert encoder.decoder.decode(encoded) == to_binary_array(texts)
    assert [library.decode(piece_ids) for piece_ids in encoded.to_pylist()] == texts


@pytest.mark.parametrize("longest", [0, 3, 10**6])
def test_sampling_is_independent_of_pre_token_length_threshold(
    encoder, monkeypatch, longest
):
    texts = to_binary_array(
        ["a" * 2500, f"{generate_text(1, 40)}{' ' * 1500}{'the' * 700}", "", "梦龘 x"]
    )
    seeds = np.arange(len(texts), dtype=np.uint64)
    expected = encoder.encode(texts, seeds)
    monkeypatch.setattr(lattice, "_LONGEST_IN_STEP", longest)
    assert encoder.encode(texts, seeds) == expected
    assert encoder.decoder.decode(expected) == texts


def test_sampled_segmentations_match_exact_distribution(library, encoder):
    piece_to_id = {piece: piece_id for piece_id, piece in text_pieces(library).items()}
    log_probs = piece_log_probabilities(library)

    def enumerate_paths(text):
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
        ]
        return [
            (piece_to_id[prefix], *rest)
            for prefix in prefixes
            for rest in enumerate_paths(text[len(prefix) :])
        ] or [()]

    weights = {
        path: math.exp(0.1 * sum(map(log_probs.get, path)))
        for path in enumerate_paths("▁then▁in")
    }
    num_samples = 40_000
    samples = encoder.encode(
        to_binary_array(["then in"] * num_samples),
        np.arange(num_samples, dtype=np.uint64) << 20,
    )
    path_counts = Counter(map(tuple, samples.to_pylist()))
    assert set(path_counts) <= set(weights) and len(weights) > 30
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(path_counts[path] - expected) < 5 * math.sqrt(expected) + 1


def test_edge_case_rows_round_trip(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, "piece_ids", "decoded")
    rows = decode_pieces(sample_pieces(docs_df)).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == EDGE_CASE_ROWS
    assert all(row.round_trip for row in rows)
    assert [row.piece_ids for row in rows[:2]] == [None, []]
    assert rows[-1] == rows[-2]


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 2, 80)) for doc_id in range(12)]
    )

    def collect_samples(df, **options):
        rows = sample_pieces(df, **options).collect()
        return {row.doc_id: tuple(row.piece_ids) for row in rows}

    baseline = collect_samples(docs_df)
    assert baseline == collect_samples(docs_df.orderBy("text").coalesce(1))
    assert len({*baseline.values(), *collect_samples(docs_df, seed=1).values()}) == 24


def test_invalid_ids_decode_to_replacement_character(spark, library):
    piece_id = library.piece_to_id("▁the")
    df = spark.createDataFrame(
        [([1, piece_id, None, -1, 10**6, 0, 2],)], "piece_ids array<int>"
    )
    assert decode_pieces(df.coalesce(1)).first().decoded == "the" + "\ufffd" * 4


def test_empty_tables(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []
    assert decode_pieces(sample_pieces(create_documents_df(spark, []))).collect() == []


def test_sentencepiece_decodes_sample_documents(spark, small_dir, library):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    rows = queries.sampled_segmentations(spark, small_dir).collect()
    assert {row.doc_id: library.decode(row.piece_ids) for row in rows} == texts
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)
