"""Reproducible sampling and lossless decoding of SentencePiece segmentations.

The built-in sampler uses one random generator per process, so its output changes with partitioning
and task retries. Here sampling is determined by the row key and a seed. Text is not normalised,
and out-of-vocabulary characters fall back to byte pieces. Byte fallback also applies to U+2581,
which SentencePiece would otherwise turn into a space. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfloom.llm import arrays
from shelfloom.llm.lattice import NOTHING, RAW_BYTES, PathSampler
from shelfloom.llm.pieces import SPACE_MARK, byte_ids, read_model, text_pieces
from shelfloom.llm.tasks import decoded, with_computed_columns
from shelfloom.llm.words import code_points

ALPHA = 0.2

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)


def sample_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    alpha: float = ALPHA,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled with weight ``probability ** alpha``.

    An ``alpha`` of 0 samples uniformly, and a large value picks the most likely segmentation.
    Use a different ``seed`` for each training epoch. Also adds ``round_trip``, which is true if the
    ids decode to the original bytes and is false only for invalid UTF-8. Existing columns with
    these names are replaced.

    Null text gives null ids and empty text gives an empty array. Long texts are not truncated. Rows
    with the same key and text get the same ids, even if the key is null. Empty input returns an
    empty result.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(read_model(model_path), alpha)
    )

    def encode(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        ids = encoder.value.encode(texts, seeds.to_numpy().view(np.uint64))
        return [ids, pc.equal(encoder.value.decoder.decode(ids), texts).fill_null(True)]

    inputs = F.col(text_col).cast("binary"), F.xxhash64(
        key_col, F.lit(seed).cast("bigint")
    )
    return with_computed_columns(
        docs, encode, "piece_ids array<int>, round_trip boolean", *inputs
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column, replacing it if it already exists.

    A null array gives null and an empty array gives an empty string. Control pieces produce no
    output. Null, unknown and out-of-range ids decode to U+FFFD, as do invalid UTF-8 bytes.
    """
    decoder = df.sparkSession.sparkContext.broadcast(Decoder(read_model(model_path)))
    ids = F.col(ids_col).cast("array<bigint>")
    decoded_df = with_computed_columns(
        df, lambda id_lists: [decoder.value.decode(id_lists)], "decoded binary", ids
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def piece_log_probabilities(model: SentencePieceProcessor) -> dict[int, float]:
    """Return the unigram log probability of each text piece, keyed by piece id.

    A BPE model stores integer merge ranks instead of probabilities. Its ids are ordered by
    frequency, so the probabilities are estimated using Zipf's law.
    """
    scores = {piece_id: model.get_score(piece_id) for piece_id in text_pieces(model)}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    weights = 1 / (np.array(list(scores)) + 1)
    return dict(zip(scores, np.log(weights / weights.sum()).tolist()))


class Decoder:
    """Decodes piece ids to bytes using a lookup table."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        self._unknown = processor.unk_id()
        piece_bytes = [b""] * processor.get_piece_size()
        piece_bytes[self._unknown] = "\ufffd".encode()
        for byte_value, piece_id in enumerate(byte_ids(processor)):
            piece_bytes[piece_id] = bytes([byte_value])
        for piece_id, piece in text_pieces(processor).items():
            piece_bytes[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = arrays.from_lists(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        content, piece_offsets = arrays.from_binary(
            self._spellings.take(ids.astype(np.int32))
        )
        texts = arrays.to_binary(content, piece_offsets[offsets]).to_pylist()
        unprefixed = [text.removeprefix(self.prefix.encode()) for text in texts]
        return pa.array(
            unprefixed,
            pa.binary(),
            mask=id_lists.is_null().to_numpy(zero_copy_only=False),
        )


class Encoder:
    """Encodes texts as piece ids by sampling a segmentation."""

    def __init__(self, model: bytes, alpha: float) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in text_pieces(processor).items()
        }
        scores = piece_log_probabilities(processor)
        self.decoder = Decoder(model)
        self._byte_ids = byte_ids(processor)
        self._sampler = PathSampler(
            ids, {piece: alpha * scores[piece_id] for piece, piece_id in ids.items()}
        )

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        prefixed = [
            text and self.decoder.prefix + text
            for text in decoded(texts.fill_null(b""))
        ]
        points, offsets = code_points(prefixed)
        ids_by_end = self._sampler.sample(points, offsets, seeds)

        fallback_points = points[ids_by_end == RAW_BYTES]
        counts = (ids_by_end != NOTHING).astype(np.int64)
        counts[ids_by_end == RAW_BYTES] += np.searchsorted(
            _UTF8_STEPS, fallback_points, side="right"
        )
        fallback_bytes = np.frombuffer(
            fallback_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids_by_end, counts)
        ids[ids == RAW_BYTES] = self._byte_ids[fallback_bytes]
        id_offsets = pa.array(arrays.sizes_to_offsets(counts)[offsets], pa.int32())
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())
