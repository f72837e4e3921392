"""SentencePiece model loading, vocabulary lookup and pre-tokenization."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfloom.llm.words import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_PAIR_BITS = 22


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def text_pieces(model: SentencePieceProcessor) -> dict[int, str]:
    """Return an id-to-piece mapping, excluding control, unknown and byte pieces."""
    return {
        piece_id: model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }


def byte_ids(model: SentencePieceProcessor) -> np.ndarray:
    """Return the piece id for each byte value. Encoding arbitrary text requires byte fallback."""
    ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, ids)):
        raise ValueError("The SentencePiece model must have byte fallback")
    return np.array(ids, np.int32)


class PreTokenizer:
    """Splits text at boundaries no piece can span, so pre-tokens can be encoded independently.

    A split is safe between two characters if that bigram occurs in no piece. Bigrams are stored in
    a hash table; a collision only skips a split, which does not affect the encoding.
    """

    def __init__(self, pieces: Sequence[str]) -> None:
        chars, offsets = code_points(pieces)
        self._joins = np.zeros(2**_PAIR_BITS, bool)
        self._joins[np.delete(_pair_slots(chars), offsets[1:-1] - 1)] = True

    def cuts(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token offsets into the code points of a batch of texts."""
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(_pair_slots(chars))
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _pair_slots(chars: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(0x9E3779B1)
    return (chars[:-1] * multiplier + chars[1:]) * multiplier >> 32 - _PAIR_BITS
