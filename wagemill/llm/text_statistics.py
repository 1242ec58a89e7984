"""Text statistics for quality filtering, applicable to any space-delimited language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wagemill.llm.arrays import list_element_indices, ngram_hashes, run_offsets
from wagemill.llm.text import (
    TokenizedTexts,
    category_table,
    extract_code_points,
    split_words,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
)

# Ordinary sentence punctuation. All other punctuation is counted as symbols.
PUNCTUATION_CHARS = ".,;:?'\"()-"

SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, transformed to be finite and roughly normal.

    Counts and lengths are log-transformed, and ratios use the arcsine square root transform.
    """
    words = split_words(texts)
    lines = split_words(texts, "\r\n")
    text_indices, _ = list_element_indices(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    repeated_words, top_word_repeats = _count_ngram_repeats(words, hashes, 1)
    uppercase, other_letters, digits, _, symbols, punctuation = (
        _count_character_classes(texts)
    )
    visible_chars = uppercase + other_letters + digits + symbols + punctuation
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(sum_per_text(lengths) / np.maximum(words.counts, 1)),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            _arcsine_ratio(sum_per_text(lengths <= SHORT_WORD_BYTES), words.counts),
            _arcsine_ratio(repeated_words, words.counts),
            _arcsine_ratio(top_word_repeats, words.counts),
            _arcsine_ratio(_count_ngram_repeats(words, hashes, 3)[0], words.counts),
            _arcsine_ratio(
                _count_ngram_repeats(lines, lines.hashes(), 1)[0], lines.counts
            ),
            _arcsine_ratio(uppercase, uppercase + other_letters),
            _arcsine_ratio(digits, visible_chars),
            _arcsine_ratio(punctuation, visible_chars),
            _arcsine_ratio(symbols, visible_chars),
        ]
    )


def _arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count uppercase letters, other letters, digits, spaces, symbols and punctuation per text."""
    categories = category_table("Lu", "L", "M", "N", "Z", "Cc")
    char_classes = np.array([0, 1, 1, 2, 3, 3, 4], np.uint8)[categories]
    char_classes[[ord(char) for char in PUNCTUATION_CHARS]] = 5
    code_points, text_indices = extract_code_points(texts)
    return (
        np.bincount(
            text_indices * 6 + char_classes.take(code_points), minlength=len(texts) * 6
        )
        .reshape(-1, 6)
        .T
    )


def _count_ngram_repeats(
    words: TokenizedTexts, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of ``width``-grams per text, in total and for the most frequent one."""
    text_indices, positions = list_element_indices(
        np.maximum(words.counts - width + 1, 0)
    )
    ngrams = ngram_hashes(hashes, width)[words.bounds[text_indices] + positions]
    keys = np.sort(text_indices << 44 | (ngrams >> 20).view(np.int64))
    offsets = run_offsets(keys)
    total_repeats, max_repeats = np.zeros((2, len(words.counts)), np.int64)
    np.add.at(total_repeats, keys[offsets[:-1]] >> 44, np.diff(offsets) - 1)
    np.maximum.at(max_repeats, keys[offsets[:-1]] >> 44, np.diff(offsets) - 1)
    return total_repeats, max_repeats
