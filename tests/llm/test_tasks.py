from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shelfloom.llm.tasks import bounded_blocks
from tests.llm.corpus import create_documents_df


def test_blocks_respect_size_limit_with_skewed_duplicate_and_empty_rows(scattered):
    rows = [
        *[(1, "x" * 40)] * 30,
        (2, "y" * 900),
        *[(doc_id, None) for doc_id in range(400)],
        (3, ""),
    ]
    blocks = list(
        bounded_blocks(
            create_documents_df(scattered, rows, "end"), F.length("text"), 300
        )
    )
    actual = [tuple(row.values()) for block in blocks for row in block.to_pylist()]
    assert Counter(actual) == Counter((*row, "end") for row in rows)
    for block in blocks:
        row_sizes = [len(text or "?") for text in block["text"].to_pylist()]
        assert sum(row_sizes) - max(row_sizes) <= 300


def test_empty_table_yields_one_empty_block(spark):
    (block,) = bounded_blocks(create_documents_df(spark, []), F.length("text"), 10)
    assert (block.num_rows, block.column_names) == (0, ["doc_id", "text"])
