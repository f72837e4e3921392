"""Find byte windows that also appear in an earlier document, using a distributed suffix array.

1. Sample suffixes at regular intervals across the corpus to choose the range splitters.
2. In each task, extract anchored suffixes (see ``suffixes``), deduplicate them locally, and
   range-partition the rest into buckets by their leading bytes. With very many buckets, this takes
   several shuffle rounds (hops), each of which narrows the range.
3. Sort each bucket with multikey quicksort, so that equal windows are adjacent.
4. Resolve strings that straddle a bucket boundary with a single aggregation.

Each shuffle round writes a copy of its suffixes to disk. The suffixes are therefore split into as
many subsets as there are rounds and searched in sequential passes, which limits disk usage to one
full copy at any corpus size.

Bytes are compared, never hashes, so the result is exact and does not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm import arrays, suffix_buckets
from shelfloom.llm.suffix_buckets import (
    Splitters,
    deduplicate,
    merge_spans,
    sort_and_deduplicate,
)
from shelfloom.llm.suffixes import START, Suffixes, anchored_suffixes
from shelfloom.llm.tasks import Batches, map_batches
from shelfloom.workspace import materialize, eager_shuffle_cleanup

# Maximum number of sampled suffixes. Also bounds the size of the broadcast splitters.
MAX_SAMPLE = 1_000_000
# Maximum number of destinations per task, so that payloads stay large enough to compress.
FAN_OUT = 1024

_SAMPLE_PER_BUCKET = 256
_SUFFIX_BATCH_SIZE = 200_000
_SPAN_FIELDS = ["doc", "checksum", "start", "end"]
_SPAN_SCHEMA = (
    "doc bigint, checksum bigint, start bigint, end bigint, cut_string binary"
)
_PAYLOAD_SCHEMA = "bucket int, content binary, origin binary, settled binary"


@dataclass(frozen=True)
class _SearchPass:
    """Parameters for one search pass, which processes suffix subset ``number`` out of ``hops``."""

    window: int
    number: int = 0
    hops: int = 1


def repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return spans from ``start`` to ``end`` that together cover exactly the duplicate windows.

    ``texts`` has a binary ``text`` column, plus ``doc`` and ``checksum``, which identify the source
    text of each span.
    """
    sample, n_buckets = _sample_windows(texts, window, bucket_bytes)
    if sample is None:
        return texts.sparkSession.createDataFrame([], _SPAN_SCHEMA)
    n_hops = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= n_buckets)
    pass_results = []
    for pass_index in range(n_hops):
        pass_sample = sample.share(pass_index, n_hops)
        splitters = Splitters.from_sample(
            pass_sample, math.ceil(n_buckets * len(pass_sample) / len(sample))
        )
        pass_results.append(
            _run_search_pass(texts, _SearchPass(window, pass_index, n_hops), splitters)
        )
    return reduce(DataFrame.unionByName, pass_results)


def _run_search_pass(
    texts: DataFrame, share: _SearchPass, splitters: Splitters
) -> DataFrame:
    """Find duplicate spans in one suffix subset, cleaning up its shuffle files before returning."""
    spark, window = texts.sparkSession, share.window
    splitters_bc = spark.sparkContext.broadcast(splitters)
    n_buckets = len(splitters.bounds) + 1
    # Use the same fan-out in every round to keep payloads as large as possible.
    fan_out = math.ceil(n_buckets ** (1 / share.hops))
    widths = [fan_out**hop for hop in reversed(range(share.hops))]
    # Payload contents depend on input order. Sort so that a retried task produces identical
    # payloads, since some buckets may already have read the output of the earlier attempt.
    sorted_df = texts.sortWithinPartitions("doc", "checksum")
    payloads = map_batches(
        sorted_df,
        partial(_partition_suffixes, splitters_bc, share, widths[0]),
        _PAYLOAD_SCHEMA,
    )
    for width, next_width in pairwise(widths):
        # Distribute the payloads for each bucket range across as many tasks as it has buckets.
        n_tasks = F.least(F.lit(width), n_buckets - F.col("bucket"))
        repartitioned = payloads.repartitionById(
            n_buckets, F.col("bucket") + F.pmod(F.hash("origin"), n_tasks)
        )
        sorted_df = repartitioned.sortWithinPartitions("origin", "settled")
        payloads = map_batches(
            sorted_df,
            partial(_repartition_payloads, splitters_bc, window, next_width),
            _PAYLOAD_SCHEMA,
        )
    bucketed = payloads.repartitionById(n_buckets, "bucket")
    with eager_shuffle_cleanup(spark):
        spans = materialize(
            map_batches(
                bucketed, partial(_search_bucket, splitters_bc, window), _SPAN_SCHEMA
            )
        )

    # There is at most one boundary string per splitter, so their earliest doc ids can be broadcast.
    boundary_spans = spans.filter(F.col("cut_string").isNotNull())
    earliest_docs = boundary_spans.groupBy("cut_string").agg(
        F.min("doc").alias("earliest")
    )
    boundary_duplicates = boundary_spans.join(
        F.broadcast(earliest_docs), "cut_string"
    ).filter("doc > earliest")
    return spans.filter(F.col("cut_string").isNull()).unionByName(
        boundary_duplicates.drop("earliest")
    )


def _sample_windows(
    texts: DataFrame, window: int, bucket_bytes: int
) -> tuple[Suffixes | None, int]:
    """Return evenly sampled windows and the bucket count, or (None, 0) if all texts are too short."""
    n_windows = F.length("text").cast("bigint") - window + 1
    texts = texts.filter(n_windows > 0)
    (total_windows,) = texts.agg(F.sum(n_windows)).first()
    if total_windows is None:
        return None, 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(total_windows / bucket_bytes), cores)
    step = F.lit(
        math.ceil(total_windows / min(n_buckets * _SAMPLE_PER_BUCKET, MAX_SAMPLE))
    ).cast("bigint")
    first_start = F.pmod(F.xxhash64("doc", n_windows), step) + 1
    sample = (
        texts.filter(first_start <= n_windows)
        .select(
            "text",
            "doc",
            F.explode(F.sequence(first_start, n_windows, step)).alias("start"),
        )
        .select(F.substring("text", F.col("start").cast("int"), window), "doc", "start")
        .toArrow()
    )
    return _sampled_suffixes(sample, window), n_buckets


def _sampled_suffixes(sample: pa.Table, window: int) -> Suffixes:
    """Build one suffix per sampled window, plus an all-zero sentinel so the result is never empty."""
    windows, doc_ids, starts = (column.combine_chunks() for column in sample.columns)
    content = np.pad(arrays.from_binary(windows)[0], (window, 0))
    doc_keys = np.pad(doc_ids.to_numpy()[:, None], ((1, 0), (0, 1)))
    offsets = np.arange(len(doc_keys) + 1) * window
    suffixes = Suffixes.joined(anchored_suffixes(content, offsets, doc_keys, window))
    suffixes.origin[1:, START] += starts.to_numpy() - 1
    return suffixes


def _suffixes_from_texts(batches: Batches, window: int) -> Iterator[Suffixes]:
    for batch in batches:
        doc_keys = np.column_stack(
            [batch["doc"].to_numpy(), batch["checksum"].to_numpy()]
        )
        yield from anchored_suffixes(
            *arrays.from_binary(batch["text"]), doc_keys, window
        )


def _suffixes_from_payloads(
    batches: Batches, window: int, resolved_spans: list[bytes]
) -> Iterator[Suffixes]:
    """Yield the suffixes in each payload and append its spans to ``resolved_spans``."""
    for batch in batches:
        for payload in batch.to_pylist():
            resolved_spans.append(payload["settled"])
            yield Suffixes.unpack(window, payload["content"], payload["origin"])


def _partition_suffixes(
    splitters: Broadcast[Splitters], share: _SearchPass, width: int, texts: Batches
) -> Batches:
    batches = (
        batch.share(share.number, share.hops)
        for batch in _suffixes_from_texts(texts, share.window)
    )
    return _build_payloads(filter(len, batches), [], splitters.value, width)


def _repartition_payloads(
    splitters: Broadcast[Splitters], window: int, width: int, parcels: Batches
) -> Batches:
    resolved_spans: list[bytes] = []
    return _build_payloads(
        _suffixes_from_payloads(parcels, window, resolved_spans),
        resolved_spans,
        splitters.value,
        width,
    )


def _build_payloads(
    batches: Iterator[Suffixes],
    resolved_spans: list[bytes],
    splitters: Splitters,
    width: int,
) -> Batches:
    """Pack suffixes into shuffle payloads by bucket range, attaching the spans resolved so far."""
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    for distinct, duplicate_spans in map(deduplicate, _coalesce_batches(batches)):
        payloads = [
            (bucket, *suffixes.pack())
            for bucket, suffixes in splitters.deal(distinct, width)
        ]
        spans = merge_spans(
            np.concatenate([duplicate_spans, _drain_spans(resolved_spans)])
        )
        packed_spans = [
            chunk.tobytes() for chunk in np.array_split(spans, len(payloads))
        ]
        columns = map(pa.array, [*zip(*payloads), packed_spans], types)
        yield pa.record_batch(list(columns), ["bucket", "content", "origin", "settled"])


def _coalesce_batches(batches: Iterator[Suffixes]) -> Iterator[Suffixes]:
    """Merge small batches without retaining references, so each result is freed once consumed."""

    def take_until_full(batch: Suffixes | None) -> Iterator[Suffixes]:
        size = 0
        while batch is not None:
            yield batch
            size += len(batch)
            batch = next(batches, None) if size < _SUFFIX_BATCH_SIZE else None

    return (Suffixes.joined(take_until_full(first_batch)) for first_batch in batches)


def _drain_spans(resolved_spans: list[bytes]) -> np.ndarray:
    spans = np.frombuffer(b"".join(resolved_spans), np.int64).reshape(
        -1, len(_SPAN_FIELDS)
    )
    resolved_spans.clear()
    return spans


def _search_bucket(
    splitters: Broadcast[Splitters], window: int, parcels: Batches
) -> Batches:
    """Yield a bucket's duplicate spans, then its unresolved boundary spans with their bytes."""
    first_batch = next(parcels, None)
    resolved_spans = []
    if first_batch is None:
        return
    suffix_batches = _suffixes_from_payloads(
        chain([first_batch], parcels), window, resolved_spans
    )
    sorted_suffixes, duplicate_spans = sort_and_deduplicate(
        Suffixes.joined(suffix_batches)
    )
    span_arrays = [
        _drain_spans(resolved_spans),
        duplicate_spans,
        suffix_buckets.repeated_windows(sorted_suffixes),
    ]
    spans = merge_spans(np.concatenate(span_arrays))
    yield _span_batch(spans, pa.nulls(len(spans)))

    boundary_suffixes = splitters.value.on_boundary(
        first_batch["bucket"][0].as_py(), sorted_suffixes
    )
    boundary_strings = arrays.to_binary(
        boundary_suffixes.ahead.flatten(),
        np.arange(len(boundary_suffixes) + 1) * window,
    )
    yield _span_batch(suffix_buckets.covered_spans(boundary_suffixes), boundary_strings)


def _span_batch(spans: np.ndarray, boundary_strings: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        [*spans.T, boundary_strings.cast(pa.binary())], [*_SPAN_FIELDS, "cut_string"]
    )
