"""Exact SentencePiece token counts with a fast path for whole tokens.

A vocabulary string does not always encode as one token, since the merges may never produce it.
Before the job starts, every vocabulary string is therefore encoded on its own to verify which ones
yield a single token. Tasks split their texts into pre-tokens, count the verified ones directly,
and run the merges only on the remaining distinct pre-tokens. No shuffle is needed.
"""

from __future__ import annotations

from codecs import utf_32_le_decode
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfloom.llm.arrays import list_sums, to_binary
from shelfloom.llm.pieces import PreTokenizer, byte_ids, read_model, text_pieces
from shelfloom.llm.tasks import utf8, with_computed_columns
from shelfloom.llm.words import code_points

# A normalizer_spec message that overrides the model's own when appended to it: an empty character
# map, no dummy prefix and no whitespace removal. Pre-tokens are already normalized.
_NO_NORMALIZING = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_PRE_TOKEN_BYTES = 128


def count_tokens(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of each text, excluding special tokens.

    ``n_shortcut_tokens`` counts the tokens that took the fast path. Existing columns with these
    names are replaced. Null and empty texts have 0 tokens, long texts are not truncated, duplicate
    rows get equal counts, and empty input gives empty output. The model must have byte fallback.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(read_model(model_path))
    )
    schema = "n_tokens bigint, n_shortcut_tokens bigint"
    return with_computed_columns(
        docs, lambda texts: counter.value.count(texts), schema, utf8(text_col)
    )


def verified_whole_tokens(model: bytes) -> list[str]:
    """Return the vocabulary strings that, in isolation, encode to exactly their own token id."""
    encoder = SentencePieceProcessor(model_proto=model + _NO_NORMALIZING)
    pieces = text_pieces(encoder)
    encoded = encoder.encode(list(pieces.values()), num_threads=1)
    return [
        piece
        for (piece_id, piece), ids in zip(pieces.items(), encoded)
        if ids == [piece_id]
    ]


class TokenCounter:
    """Counts tokens using a model's verified whole tokens and a bounded per-worker cache."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        # Require byte fallback, or unknown characters would merge into one token across pre-tokens.
        byte_ids(processor)
        self._model = model
        self._pre_tokenizer = PreTokenizer(list(text_pieces(processor).values()))
        self._proven = to_binary(*code_points(verified_whole_tokens(model)))
        self._merged: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the total token count and the fast-path token count for each text."""
        normalized = [
            self._normalizer.normalize(text).decode() for text in texts.to_pylist()
        ]
        chars, offsets = code_points(normalized)
        boundaries = self._pre_tokenizer.cuts(chars, offsets)
        pre_tokens = to_binary(chars, boundaries).dictionary_encode()
        distinct = pre_tokens.dictionary
        indices = pre_tokens.indices.to_numpy()

        is_whole = pc.is_in(distinct, self._proven).to_numpy(zero_copy_only=False)
        to_encode = distinct.filter(~is_whole).to_numpy(zero_copy_only=False).tolist()
        counts = np.ones(len(distinct), np.int64)
        counts[~is_whole] = self._merge(to_encode)
        doc_offsets = np.searchsorted(boundaries, offsets)
        return [
            list_sums(counts[indices], doc_offsets),
            list_sums(is_whole[indices], doc_offsets),
        ]

    def _merge(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token count of each UTF-32 pre-token, encoding only the cache misses."""
        if len(self._merged) > _MAX_CACHED_PRE_TOKENS:
            self._merged.clear()
        counts = list(map(self._merged.get, pre_tokens))
        cache_misses = [i for i, count in enumerate(counts) if count is None]
        strings = [utf_32_le_decode(pre_tokens[i])[0] for i in cache_misses]
        for i, ids in zip(cache_misses, self._merger.encode(strings, num_threads=1)):
            counts[i] = len(ids)
            if len(pre_tokens[i]) <= _MAX_CACHED_PRE_TOKEN_BYTES:
                self._merged[pre_tokens[i]] = len(ids)
        return counts

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_NORMALIZING)
