"""Compute token counts for every prefix of a batch of texts using dynamic programming.

A token sequence is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is
the encoding of its own text. Of the tokens ending at a given character, exactly one is therefore
compatible with the last token of the preceding prefix, and the count is that prefix's plus one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count, pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wagemill.llm.arrays import to_list_array, sizes_to_offsets, list_element_indices

# Size of the LRU cache of token pair compatibility checks in each Python worker.
PAIR_CACHE_SIZE = 400_000

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_CODE_POINT_BITS = 21
_SLOT_BITS = 20

# The lowest code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = np.array([0, 0x80, 0x800, 0x10000])


class PrefixTokenCounter:
    """Prefix token counter for a SentencePiece BPE model with byte fallback and no normalisation.

    Tokens are identified by their node in a trie of all token suffixes. Node 0 is the empty suffix.
    Text segments are processed with vectorised operations until at most ``few_stretches`` remain
    unfinished; those are then completed one at a time.
    """

    def __init__(self, model: bytes, few_stretches: int = 32):
        self._few_stretches = few_stretches
        tokenizer = SentencePieceProcessor(model_proto=model)
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_byte,
            tokenizer.is_unused,
        )
        self._scores = {
            tokenizer.id_to_piece(token_id).replace(
                _SPACE_MARKER, " "
            ): tokenizer.get_score(token_id)
            for token_id in range(len(tokenizer))
            if not any(is_special(token_id) for is_special in special_checks)
        }
        suffixes = {
            token[start:] for token in self._scores for start in range(len(token))
        }
        self._endings = ["", *sorted(suffixes, key=len)]
        nodes = {suffix: node for node, suffix in enumerate(self._endings)}
        parents = [nodes[suffix[1:]] for suffix in self._endings]
        longest = [0] * len(nodes)
        for suffix, node in nodes.items():
            longest[node] = node if suffix in self._scores else longest[parents[node]]
        first_code_points = _to_code_points(
            "".join(suffix[0] for suffix in self._endings[1:])
        )
        self._edges = pd.Index(
            [-1, *(np.array(parents[1:]) << _CODE_POINT_BITS | first_code_points)]
        )
        self._longest = np.array(longest)
        self._shorter = self._longest[parents]
        self._lengths = np.array([max(len(suffix), 1) for suffix in self._endings])
        self._joinable = np.zeros(1 << _SLOT_BITS, bool)
        token_bigrams = _to_code_points(
            "".join(suffix[:2] for suffix in suffixes if len(suffix) > 1)
        )
        self._joinable[_bigram_hash_slots(token_bigrams)[::2]] = True
        self._fits = lru_cache(PAIR_CACHE_SIZE)(self._stays_apart)

        probe = "  Unbelievably  \N{LATIN SMALL LIGATURE FI}ne,\t\U00013000 internationalisation\n "
        expected = [len(tokenizer.encode(probe[:end])) for end in range(len(probe) + 1)]
        if self.prefix_counts([probe]).to_pylist() != [expected]:
            raise ValueError(
                "the model is not plain byte-pair encoding with byte fallback"
            )

    def prefix_counts(self, texts: list[str]) -> pa.Array:
        """Return the token count of every prefix of each text, indexed by length in code points."""
        # The model prepends a space to every non-empty text.
        code_points = _to_code_points(
            "".join(f" {text}" for text in texts).replace(_SPACE_MARKER, " ")
        )
        text_offsets = sizes_to_offsets([1 + len(text) for text in texts])

        # Encoding restarts between two characters that are not adjacent in any token. Split there
        # into short segments (mostly words) and deduplicate them so each is processed only once.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(_bigram_hash_slots(code_points))
        is_boundary[text_offsets] = True
        byte_offsets = np.flatnonzero(is_boundary) * code_points.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(code_points)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        encoded = segments.dictionary_encode()
        sizes = pc.binary_length(encoded.dictionary).to_numpy() // code_points.itemsize
        unique_segments = np.frombuffer(
            encoded.dictionary.buffers()[2], code_points.dtype, sizes.sum()
        )
        deltas = (
            self._steps(unique_segments, sizes)
            .take(encoded.indices)
            .flatten()
            .to_numpy()
        )

        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat((counts - deltas)[text_offsets[:-1]], np.diff(text_offsets))
        counts[text_offsets[:-1]] = 0
        return to_list_array(counts, text_offsets)

    def _steps(self, code_points: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the change in token count at each character of each segment."""
        offsets = sizes_to_offsets(sizes)
        last_tokens = self._longest_tokens(code_points, list_element_indices(sizes)[1])
        # Byte fallback: an out-of-vocabulary character takes one token per UTF-8 byte.
        counts = np.ones(len(code_points), np.int32)
        counts[last_tokens == 0] = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, code_points[last_tokens == 0], side="right"
        )
        starts = offsets[:-1]
        for position in count(1):
            starts = starts[sizes > position]
            sizes = sizes[sizes > position]
            if len(starts) <= self._few_stretches:
                break
            ends = pending = starts + position
            while len(pending := pending[self._shorter[last_tokens[pending]] > 0]):
                lengths = self._lengths[last_tokens[pending]]
                pairs = (lengths <= position) * last_tokens[
                    pending - lengths
                ] << 32 | last_tokens[pending]
                unique_pairs, inverse = np.unique(pairs, return_inverse=True)
                pending = pending[
                    ~np.fromiter(map(self._fits, unique_pairs.tolist()), bool)[inverse]
                ]
                last_tokens[pending] = self._shorter[last_tokens[pending]]
            lengths = self._lengths[last_tokens[ends]]
            counts[ends] += (lengths <= position) * counts[ends - lengths]
        for segment in map(slice, starts, starts + sizes):
            counts[segment] = self._finished_alone(
                last_tokens[segment], counts[segment], position
            )
        deltas = np.diff(counts, prepend=counts[:1])
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas, offsets)

    def _finished_alone(
        self, last_tokens: np.ndarray, counts: np.ndarray, num_done: int
    ) -> list[int]:
        """Finish one long segment (e.g. a row of dashes) whose first ``num_done`` counts are known."""
        shorter_token = self._shorter.item
        token_length = self._lengths.item
        tokens = [0, *last_tokens.tolist()]
        totals = [0, *counts.tolist()]
        for end in range(num_done + 1, len(tokens)):
            token = tokens[end]
            while shorter_token(token) and not self._fits(
                tokens[end - token_length(token)] << 32 | token
            ):
                token = shorter_token(token)
            tokens[end] = token
            totals[end] += totals[end - token_length(token)]
        return totals[1:]

    def _longest_tokens(
        self, code_points: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest token ending at each character within its segment, or 0 if none."""
        nodes = np.zeros(len(code_points), np.int64)
        active = np.arange(len(code_points))
        depth = 0
        while len(active := active[positions[active] >= depth]):
            edges = nodes[active] << _CODE_POINT_BITS | code_points[active - depth]
            children = self._edges.get_indexer(edges)
            active = active[children > 0]
            nodes[active] = children[children > 0]
            depth += 1
        return self._longest[nodes]

    def _stays_apart(self, pair: int) -> bool:
        """Return whether BPE-encoding the concatenation of two tokens yields the same tokens."""
        tokens = [self._endings[node] for node in divmod(pair, 1 << 32) if node]
        parts = list("".join(tokens))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best = scores.index(max(scores))
            if scores[best] == -inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts == tokens


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _bigram_hash_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points. A collision only results in a longer segment."""
    return (code_points[:-1] * 65599 + code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _SLOT_BITS
