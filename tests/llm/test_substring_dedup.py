from __future__ import annotations

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import queries, suffix_array, suffix_buckets
from shelfloom.llm.arrays import run_offsets
from shelfloom.llm.multikey import multikey_quicksort
from shelfloom.llm.substring_dedup import cut_repeated_passages, drop_repeated_passages
from shelfloom.llm.suffix_buckets import Splitters
from shelfloom.llm.suffixes import Suffixes
from tests.llm.corpus import create_documents_df, generate_text, read_table_rows


def brute_force_dedup(rows, window):
    """Return the removed spans and remaining bytes of each row, keyed by (doc_id, text)."""
    rows = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, _, content in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for start in range(len(content) - window + 1):
            min_doc_ids.setdefault(content[start : start + window], doc_id)
    results = {}
    for doc_id, text, content in rows:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[content[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = b"x" * window
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining
    return results


def assert_matches_brute_force(spark, rows, window=50, **options):
    docs_df = create_documents_df(spark, rows, "spans", "doc", "checksum", "kept")
    actual = cut_repeated_passages(docs_df, window, **options).collect()
    expected = brute_force_dedup(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id, row.text
        ]
        assert (row.spans, row.doc, row.checksum) == ("spans", "doc", "checksum")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=200
    )
)
def test_multikey_quicksort_is_stable(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3), max_size=200))
def test_multikey_quicksort_sorts_runs_independently(rows):
    rows.sort(key=lambda row: row[0])
    keys = np.array(rows, np.uint64).reshape(-1, 3)
    order = multikey_quicksort(keys[:, 1:], run_offsets(keys[:, 0]))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=3).map(
        b"".join
    )
)


@settings(deadline=None, database=None)
@given(BYTE_STRINGS, BYTE_STRINGS, st.sampled_from(["left", "right"]))
def test_prefix_search_matches_full_string_search(bounds, keys, side):
    bounds = np.sort(np.array(bounds, "S24"))
    keys = np.array(keys, "S16")
    expected = bounds.searchsorted(keys, side)
    assert suffix_buckets._places(bounds, keys, side).tolist() == expected.tolist()


def test_deduplicate_matches_sort_based_deduplication():
    texts = [
        f"{generate_text(seed, 40)} {generate_text(seed % 3, 40)}".encode()
        for seed in range(30)
    ]
    batch = pa.record_batch(
        {"text": texts, "doc": range(30, 0, -1), "checksum": [0] * 30}
    )
    suffixes = Suffixes.joined(suffix_array._suffixes_from_texts([batch], 50))
    remaining, duplicates = suffix_buckets.deduplicate(suffixes)
    expected_remaining, expected_duplicates = suffix_buckets.sort_and_deduplicate(
        suffixes
    )
    assert len(duplicates) and sorted(duplicates.tolist()) == sorted(
        expected_duplicates.tolist()
    )
    assert sorted(remaining.origin.tolist()) == sorted(
        expected_remaining.origin.tolist()
    )


@pytest.mark.parametrize("doc", [0, -1, 2**62])
@pytest.mark.parametrize(
    "text", [b"\0" * 50, generate_text(1, 90).encode()], ids=["zeros", "prose"]
)
def test_pack_unpack_round_trip(doc, text):
    batch = pa.record_batch({"text": [text], "doc": [doc], "checksum": [0]})
    suffixes = Suffixes.joined(suffix_array._suffixes_from_texts([batch], 50))
    unpacked = Suffixes.unpack(50, *suffixes.pack())
    assert np.array_equal(unpacked.content, suffixes.content)
    assert np.array_equal(unpacked.origin, suffixes.origin)


def test_edge_case_rows_match_brute_force(scattered):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    window_text = "0123456789" * 5
    rows = [
        *[(1, None), (2, ""), (3, "short"), (4, "short"), (None, passage)],
        *[
            (-7, f"{passage} twice {passage}"),
            (9, f"{generate_text(3, 9)} {passage} {generate_text(4, 9)}"),
        ],
        *[
            (10, generate_text(5, 40)),
            (10, generate_text(5, 40)),
            (11, generate_text(5, 40)),
            (11, generate_text(6, 40)),
        ],
        *[(20, window_text), (21, f"a{window_text}b"), (22, f"c{window_text[:49]}d")],
        *[
            (30, generate_text(7, 30)[:40]),
            (31, generate_text(7, 30)[40:80]),
            (32, generate_text(7, 30)),
        ],
        *[
            (40, "a" * 3000),
            (41, "a" * 70 + "b"),
            (42, "\0" * 60),
            (43, "x" + "\0" * 50),
        ],
        *[(50, long_text), (2**62, f"{long_text[60_000:140_000]}!{long_text[:999]}")],
    ]
    assert_matches_brute_force(scattered, rows, bucket_bytes=40_000)


@pytest.mark.parametrize("window", [1, 7, 24, 50, 130])
def test_repetitive_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, window + 9))) for _ in range(9)
    ]
    doc_ids = rng.sample(range(-99, 400), 120)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 7))))
        for doc_id in doc_ids
    ]
    assert_matches_brute_force(spark, rows, window)


def test_substring_in_every_document_is_deduplicated_across_buckets(spark):
    assert_matches_brute_force(
        spark, [(doc_id, "=" * 50) for doc_id in range(300, 0, -1)]
    )


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "FAN_OUT", 4)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)}{'=' * (doc_id % 70)}{generate_text(doc_id % 9, 12)}",
        )
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, rows)


def test_empty_shards_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "FAN_OUT", 2)
    assert_matches_brute_force(
        spark, [(doc_id, "=" * 50) for doc_id in range(8)], bucket_bytes=1
    )


def test_suffixes_are_sharded_evenly_by_prefix():
    batch = pa.record_batch(
        {"text": [generate_text(1, 9000).encode() * 2], "doc": [1], "checksum": [0]}
    )
    suffixes = Suffixes.joined(suffix_array._suffixes_from_texts([batch], 50))
    shards = [suffixes.share(shard_id, 3) for shard_id in range(3)]
    assert sum(map(len, shards)) == len(suffixes)
    assert max(map(len, shards)) < 0.4 * len(suffixes)
    assert sum(len(set(shard.leads)) for shard in shards) == len(set(suffixes.leads))


def test_hot_prefix_is_distributed_across_buckets():
    texts = [f"{'-' * 200}{doc_id}".encode() for doc_id in range(2000)]
    sample = pa.table(
        {"window": [b"-" * 50] * 200, "doc": range(0, 2000, 10), "start": [1] * 200}
    )
    splitters = Splitters.from_sample(suffix_array._sampled_suffixes(sample, 50), 2)
    bucket_sizes = np.zeros(len(splitters.bounds) + 1)
    broadcast_stub = SimpleNamespace(value=splitters)
    search_pass = suffix_array._SearchPass(window=50)
    for doc_id, text in list(enumerate(texts))[::20]:
        batch = pa.record_batch({"text": [text], "doc": [doc_id], "checksum": [0]})
        (packed_batch,) = suffix_array._partition_suffixes(
            broadcast_stub, search_pass, 1, [batch]
        )
        for row in packed_batch.to_pylist():
            bucket_sizes[row["bucket"]] += len(
                Suffixes.unpack(50, row["content"], row["origin"])
            )
    assert bucket_sizes.max() < bucket_sizes.sum() / 10


def test_empty_table_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, "tiny")])


def test_dedup_keeps_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(1, 20)
    rows = [
        (1, f"{passage}é"),
        (2, f"new {passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows, "spans", "kept")
    assert sorted(drop_repeated_passages(docs_df).collect()) == [
        (doc_id, text, "spans", "kept")
        for doc_id, text in [rows[0], (2, "new  end"), *rows[3:]]
    ]


def test_sample_documents_match_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 50
    )
    assert sorted(queries.repeated_passage_removal(spark, small_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in sorted(expected.items())
        for size in [len(text.encode())]
    ]
