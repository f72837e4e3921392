from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfloom.llm import queries
from shelfloom.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_items,
)
from shelfloom.workspace import materialize
from tests.llm.corpus import create_documents_df, generate_text, read_table_rows


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_overlaps(docs, items):
    benchmark = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := get_shingles(text))
    ]
    return Counter(
        (
            doc_id,
            item_id,
            len(shingles),
            len(shingles & doc_shingles),
            len(shingles & doc_shingles) / len(shingles),
        )
        for doc_id, doc_shingles in [
            (doc_id, get_shingles(text)) for doc_id, text in docs
        ]
        for item_id, shingles in benchmark
        if 5 * len(shingles & doc_shingles) >= 4 * len(shingles)
    )


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(block_bytes=5000)]
)
def test_partial_overlaps_in_long_documents_match_brute_force(spark, search):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, num_words))
        for item_id, num_words in enumerate([5, 6, 9, 14, 37, 70, 700])
    ]
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.02))])
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id + 100, 40_000 if doc_id == 7 else 60)}\n{excerpt.upper()}, fin",
            )
        )
    items += [items[3], (None, items[4][1]), (20, None), (21, ""), (22, "ka lo")]
    docs += [
        (None, items[3][1]),
        (200, None),
        (201, ""),
        (202, "ka lo"),
        *[(203, items[0][1])] * 2,
    ]

    docs_df = create_documents_df(spark, docs, "id", "item_id")
    matches = find_benchmark_items(docs_df, create_benchmark_df(spark, items), search)
    expected = brute_force_overlaps(docs, items)
    assert Counter(map(tuple, matches.collect())) == expected
    assert 40 < len({doc_id for doc_id, *_ in expected}) < 140


def test_containment_threshold_is_inclusive_at_80_percent(spark):
    words = generate_text(1, 14).split()
    docs = create_documents_df(
        spark, [(1, " ".join(words[:12])), (2, " ".join(words[:11]))]
    )
    matches = find_benchmark_items(
        docs, create_benchmark_df(spark, [(5, " ".join(words))])
    )
    assert matches.collect() == [(1, 5, 10, 8, 0.8)]


def test_scripts_without_spaces_are_matched_by_character(spark):
    docs = create_documents_df(
        spark, [(1, "前言下列哪个数是质数答案"), (2, "下列哪个数不好")]
    )
    matches = find_benchmark_items(
        docs, create_benchmark_df(spark, [(0, "下列哪个数是质数？")])
    )
    assert [row.doc_id for row in matches.collect()] == [1]


def test_drop_contaminated_preserves_clean_rows(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    rows = [
        *[(item_id, f"a {text} b") for item_id, text in items],
        (7, generate_text(9, 50)),
        (8, None),
    ]
    docs = create_documents_df(spark, rows, "matches")
    config = ContainmentConfig(block_bytes=500)
    clean_docs = drop_contaminated(docs, create_benchmark_df(spark, items), config)
    assert sorted(clean_docs.collect()) == [(*row, "matches") for row in rows[6:]]


def test_drop_contaminated_with_multiple_blocks_does_not_release_input(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(4)]
    docs = materialize(create_documents_df(spark, [*items, (9, generate_text(9, 20))]))
    clean_docs = drop_contaminated(
        docs, create_benchmark_df(spark, items), ContainmentConfig(block_bytes=100)
    )
    assert [row.doc_id for row in clean_docs.collect()] == [9]
    assert docs.count() == 5


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 9))]
    assert find_benchmark_items(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).collect()
        == rows
    )


def test_sample_contamination_matches_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = brute_force_overlaps(
        docs, read_table_rows(medium_dir, "benchmark", "item_id", "text")
    )
    matches = queries.benchmark_contamination(spark, medium_dir).collect()
    assert matches and Counter(map(tuple, matches)) == expected
