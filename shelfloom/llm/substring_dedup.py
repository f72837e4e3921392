"""Exact substring deduplication: remove passages that appear in an earlier document.

A distributed suffix array (see ``suffix_array``) finds the duplicate spans. They are aggregated per
document, joined back to the documents and removed from the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm import arrays
from shelfloom.llm.suffix_array import repeated_spans
from shelfloom.llm.suffix_buckets import merge_spans
from shelfloom.llm.tasks import unique_column_name, utf8, with_computed_columns

WINDOW = 50
MAX_WINDOW = 1024
BUCKET_BYTES = 4 << 20

_CUT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


def cut_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also appears in a document with a smaller id.

    Adds ``removed``, the merged spans as byte offsets ``start`` and ``end`` (exclusive), and
    ``kept``, the remaining UTF-8 bytes. Existing columns with these names are replaced. Ids must be
    integers. Each task sorts the suffixes of about ``bucket_bytes`` of text and uses roughly 40
    times that much memory.

    Null text is treated as empty. Texts shorter than the window and passages that repeat only
    within one document are preserved. Rows with the same id are not deduplicated against each
    other, so duplicate rows get the same result. Rows with a null id are excluded from matching and
    keep their full text. Long texts are not truncated. Empty input returns an empty result.
    """
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = _with_spans(
        docs, spans_col, window, id_col, text_col, bucket_bytes
    )
    return with_computed_columns(
        docs_with_spans, _cut, _CUT_SCHEMA, utf8(text_col), F.col(spans_col)
    ).drop(spans_col)


def drop_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove duplicate passages from the text column, as in :func:`cut_repeated_passages`.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Documents
    that become empty are dropped. Rows without duplicate spans, including those with null or empty
    text, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    kept_col = unique_column_name(docs, "kept")
    docs_with_spans = _with_spans(
        docs, spans_col, window, id_col, text_col, bucket_bytes
    )
    has_duplicates = F.col(spans_col).isNotNull()
    affected_text = F.when(has_duplicates, utf8(text_col)).otherwise(F.lit(b""))
    new_text = F.when(has_duplicates, F.col(kept_col).cast("string")).otherwise(
        F.col(text_col)
    )
    return (
        with_computed_columns(
            docs_with_spans,
            _cut_characters,
            f"{kept_col} binary",
            affected_text,
            F.col(spans_col),
        )
        .filter(~has_duplicates | (F.length(kept_col) > 0))
        .withColumn(text_col, new_text)
        .drop(spans_col, kept_col)
    )


def _with_spans(
    docs: DataFrame,
    spans_col: str,
    window: int,
    id_col: str,
    text_col: str,
    bucket_bytes: int,
) -> DataFrame:
    """Add each text's duplicate spans, which may overlap, as ``start << 32 | end``; null if none."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have from 1 to {MAX_WINDOW} bytes")
    doc_id = F.col(id_col).cast("bigint")
    checksum = F.crc32(utf8(text_col))
    texts = docs.filter(doc_id.isNotNull()).select(
        utf8(text_col).alias("text"), doc_id.alias("doc"), checksum.alias("checksum")
    )
    # The number of spans per byte is bounded, so text length bounds the size of these arrays.
    spans_by_doc = (
        repeated_spans(texts, window, bucket_bytes)
        .groupBy("doc", "checksum")
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("spans"))
        .select(F.struct("doc", "checksum", "spans").alias(spans_col))
    )
    join_condition = [
        doc_id == F.col(spans_col)["doc"],
        checksum == F.col(spans_col)["checksum"],
    ]
    return docs.join(spans_by_doc, join_condition, "left").withColumn(
        spans_col, F.col(spans_col)["spans"]
    )


def _cut(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    content, offsets = arrays.from_binary(texts)
    row_indices, starts, ends = _maximal_runs(spans)
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = arrays.to_lists(
        merged_spans, np.searchsorted(row_indices, np.arange(len(offsets)))
    )
    keep_mask = np.ones(len(content), bool)
    keep_mask[arrays.concat_ranges(offsets[row_indices] + starts, ends - starts)] = (
        False
    )
    return [removed, _remaining_bytes(content, offsets, keep_mask)]


def _cut_characters(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    content, offsets = arrays.from_binary(texts)
    row_indices, starts, ends = _maximal_runs(spans)
    char_indices = np.cumsum(content & 0xC0 != 0x80)
    keep_char = np.ones(len(content) + 1, bool)
    keep_char[
        char_indices[arrays.concat_ranges(offsets[row_indices] + starts, ends - starts)]
    ] = False
    return [_remaining_bytes(content, offsets, keep_char[char_indices])]


def _maximal_runs(spans: pa.ListArray) -> np.ndarray:
    """Merge each row's spans and return their row indices, start offsets and end offsets."""
    packed, offsets = arrays.from_lists(spans)
    return merge_spans(
        np.column_stack([arrays.parent_indices(offsets), *np.divmod(packed, 2**32)])
    ).T


def _remaining_bytes(
    content: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    return arrays.to_binary(
        content[keep_mask], arrays.sizes_to_offsets(keep_mask)[offsets]
    ).cast(pa.binary())
