from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfloom.llm.segmentation import decode_pieces
from shelfloom.workspace import materialize
from tests.llm.corpus import generate_text

PASSAGE = generate_text(1000, 60)
TEST_ITEM = generate_text(1001, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 50) for doc_id in range(100, 200)} | {
    1: generate_text(1, 30_000)
}
# "grobnak" is a made-up placeholder for a toxic word.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 50)} grobnak" for doc_id in range(200, 230)
}
ROWS = [
    *[
        *CLEAN_DOCS.items(),
        *TOXIC_DOCS.items(),
        (100, CLEAN_DOCS[100]),
        (None, CLEAN_DOCS[101]),
    ],
    *[(300, CLEAN_DOCS[102]), (301, f"{CLEAN_DOCS[1]} fin"), (302, None), (303, "")],
    *[
        (310, f"{generate_text(310, 50)}({PASSAGE})"),
        (311, f"[{PASSAGE}]{generate_text(311, 50)}"),
    ],
    (320, f"{generate_text(320, 50)} {TEST_ITEM}"),
]
CONFLICTING_COLUMNS = [
    "score",
    "place",
    "spans",
    "kept",
    "matches",
    "computed",
    "piece_ids",
]


def write_tables(data_dir, rows):
    columns = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    values = [
        (doc_id, text, len(text or ""), *CONFLICTING_COLUMNS) for doc_id, text in rows
    ]
    tables = {
        "documents": pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        ),
        "labels": pa.table(
            {"doc_id": [*CLEAN_DOCS, *TOXIC_DOCS], "toxic": [0] * 101 + [1] * 30}
        ),
        "benchmark": pa.table({"item_id": [0], "text": [TEST_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input documents followed by the output of each pipeline stage."""
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), ROWS)
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_removes_only_expected_documents(outputs):
    ids = [{row.doc_id for row in docs.select("doc_id").collect()} for docs in outputs]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [set(TOXIC_DOCS), {300, 301, 303}, set(), {320}, set()]


def test_stages_preserve_document_columns(outputs):
    for docs in outputs[1:-1]:
        assert docs.dtypes == outputs[0].dtypes
        assert all(
            row[2:] == (len(row.text or ""), *CONFLICTING_COLUMNS)
            for row in docs.collect()
        )


def test_tokens_decode_to_cleaned_text(outputs):
    decoded = decode_pieces(outputs[-1]).select("doc_id", "decoded").collect()
    expected = {**CLEAN_DOCS, None: CLEAN_DOCS[101], 302: None, 310: dict(ROWS)[310]}
    expected[311] = f"[]{generate_text(311, 50)}"
    assert len(decoded) == len(expected) and dict(decoded) == expected


def test_empty_input_yields_no_tokens_and_is_not_deleted(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
    assert (tmp_path / "documents.parquet").exists()
