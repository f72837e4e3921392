"""Vectorised tokenisation and word hashing for batches of texts, using flat arrays."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import regex

from shelfloom.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges, mix64

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets([len(text) for text in texts])


@cache
def character_table(character_class: str) -> np.ndarray:
    """Return a boolean lookup table marking the code points that match a regex character class."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(points), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


class Words:
    """A batch of texts tokenised into lowercase words (runs of letters, marks and digits).

    ``starts`` and ``ends`` have one element per word, and ``offsets`` delimits each text's words.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        terminated_texts = [f"{text.lower()}\n" for text in texts]
        self._points, text_offsets = code_points(terminated_texts)
        is_word_char = character_table(WORD_CHARACTER).take(self._points)
        is_joinable = is_word_char & ~character_table(_UNSPACED).take(self._points)
        is_continuation = np.zeros(len(is_word_char) + 1, bool)
        is_continuation[1:-1] = is_joinable[1:] & is_joinable[:-1]
        self.starts = np.flatnonzero(is_word_char & ~is_continuation[:-1])
        self.ends = np.flatnonzero(is_word_char & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

        # Prefix sums of a polynomial hash, so that any span can be hashed in constant time.
        self._powers = np.cumprod(np.full(len(self._points) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(self._points) + 1, np.uint64)
        np.cumsum(self._points * self._powers[:-1], out=self._sums[1:])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_stretches(self.starts, self.ends)

    def hash_stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each character span."""
        size = len(self._points)
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[size - starts]
        return mix64(aligned * np.uint64(pow(int(GOLDEN_GAMMA), -size, 2**64)))

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles and the per-text offsets."""
        shingle_counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        shingle_starts = concat_ranges(self.offsets[:-1], shingle_counts)
        word_hashes = self.hashes()
        combined = word_hashes[shingle_starts]
        for step in range(1, width):
            combined = combined * GOLDEN_GAMMA + word_hashes[shingle_starts + step]
        return mix64(combined), sizes_to_offsets(shingle_counts)

    def spelled(self, text_index: int) -> list[str]:
        """Return the words of the text at ``text_index`` as strings."""
        word_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        starts = self.starts[word_slice]
        ends = self.ends[word_slice]
        if len(starts) == 0:
            return []
        content = self._points[starts[0] : ends[-1]].tobytes().decode("utf-32-le")
        bounds = zip((starts - starts[0]).tolist(), (ends - starts[0]).tolist())
        return [content[start:end] for start, end in bounds]
