"""Vectorized tokenization of text batches into flat arrays of words and code points."""

from __future__ import annotations

import string
import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagemill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    list_element_indices,
    mix_hash64,
)

# Spark SQL expression that splits ``text`` into words on ASCII whitespace.
WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix_hash64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, self.ends)
        word_indices, chunk_indices = list_element_indices(
            (self.ends - self.starts - 1) >> 3
        )
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + 8 * chunk_indices + 8,
                self.ends[word_indices],
            ),
        )
        return hashes


def split_words(texts: pa.Array, separators: str = string.whitespace) -> TokenizedTexts:
    """Split one or more non-null texts on the ASCII characters in ``separators``."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), separators[0] * 8, "")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: offsets[-1]].to_pybytes()
    word_mask = data.translate(
        bytes(chr(byte) not in separators for byte in range(256))
    )
    boundaries = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides; return the code points and their text indices."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, np.repeat(
        np.arange(len(padded)), [len(text) for text in padded]
    )


@cache
def category_table(*categories: str) -> np.ndarray:
    """Map each code point to the index of its first match among the Unicode ``categories``.

    A category may be general (``L``) or specific (``Lu``). The empty string matches everything.
    """

    @cache
    def get_category_index(category: str) -> int:
        return [category.startswith(prefix) for prefix in (*categories, "")].index(True)

    code_point_categories = map(
        unicodedata.category, map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(map(get_category_index, code_point_categories), np.uint8)
