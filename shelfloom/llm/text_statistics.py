"""Language-agnostic text quality statistics, computed over whole texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfloom.llm.arrays import list_sums, parent_indices, run_offsets
from shelfloom.llm.words import Words, character_table, code_points

_CHARACTER_CLASSES = {
    "letter_share": r"\p{L}",
    "upper_case_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "white_space_share": r"\s",
    "sentence_mark_share": r"\p{Sentence_Terminal}",
    "symbol_share": r"[^\p{L}\p{M}\p{N}\s\p{Terminal_Punctuation}'’-]",
}
_SHORT_WORD = 3

STATISTICS = (
    "characters",
    *_CHARACTER_CLASSES,
    "words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_phrase_share",
    "lines",
    "mean_line_length",
    "distinct_line_share",
    "finished_line_share",
)


def text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    stats = (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return np.column_stack([stats[name] for name in STATISTICS])


def _character_statistics(texts: Sequence[str]) -> dict[str, np.ndarray]:
    chars, offsets = code_points(texts)
    return {"characters": np.diff(offsets)} | {
        name: _mean(character_table(pattern).take(chars), offsets)
        for name, pattern in _CHARACTER_CLASSES.items()
    }


def _word_statistics(texts: Sequence[str]) -> dict[str, np.ndarray]:
    words = Words(texts)
    lengths = words.ends - words.starts
    stats = {
        "words": np.diff(words.offsets),
        "mean_word_length": _mean(lengths, words.offsets),
        "short_word_share": _mean(lengths <= _SHORT_WORD, words.offsets),
    }
    for unit, ngram_size in (("word", 1), ("pair", 2), ("phrase", 5)):
        distinct_ratio, top_ratio = _repetition(*words.shingle_hashes(ngram_size))
        stats |= {
            f"distinct_{unit}_share": distinct_ratio,
            f"top_{unit}_share": top_ratio,
        }
    return stats


def _line_statistics(texts: Sequence[str]) -> dict[str, np.ndarray]:
    is_terminator = character_table(_CHARACTER_CLASSES["sentence_mark_share"])
    counts = []
    for text in texts:
        lines = [line for line in map(str.strip, text.splitlines()) if line]
        num_terminated = np.count_nonzero(
            is_terminator[[ord(line[-1]) for line in lines]]
        )
        counts.append(
            (len(lines), sum(map(len, lines)), len(set(lines)), num_terminated)
        )
    lines, *totals = np.array(counts).reshape(-1, 4).T
    names = "mean_line_length", "distinct_line_share", "finished_line_share"
    return {"lines": lines} | dict(zip(names, totals / np.maximum(lines, 1)))


def _repetition(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-hash ratio and the relative frequency of its most common hash."""
    sorted_keys = np.sort(
        parent_indices(offsets).astype(np.uint64) << 40 | hashes >> 24
    )
    runs = run_offsets(sorted_keys)
    doc_offsets = np.searchsorted(runs, offsets)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    sizes = np.maximum(np.diff(offsets), 1)
    np.maximum.at(max_counts, parent_indices(doc_offsets), np.diff(runs))
    return np.diff(doc_offsets) / sizes, max_counts / sizes


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return list_sums(values, offsets) / np.maximum(np.diff(offsets), 1)
