"""Approximate matching of many items against texts, using word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the current word, then advances if a random bit derived from the step and word is
set. Two walks resynchronize soon after an edit, so a small edit distance gives a small Hamming
distance. Sampling a few coordinates of a walk then yields a locality-sensitive hash (LSH).
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagemill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    list_element_indices,
    ngram_hashes,
)
from wagemill.llm.text import TokenizedTexts, split_words

# Longer items are searched in chunks. At least one chunk has no more than its proportion of the edits.
CHUNK_WORDS = 64

# Number of hash keys per walk, and number of coordinates sampled for each key.
HASHES_PER_WALK = 8
SAMPLED_COORDINATES = 3

# Number of randomly edited windows used to estimate recall, and the limit on the number of walks.
CALIBRATION_TRIALS = 1000
MAX_WALKS = 128

_WINDOW_BATCH_SIZE = 512
_FILTER_BITS = 20


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words without punctuation. Han and kana are split by character."""
    lowered = pc.utf8_lower(texts)
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pM\pN\x00-\x7f]", " ")
    spaced = pc.replace_substring_regex(
        cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return split_words(spaced, string.whitespace + string.punctuation)


def find_closest_match(pattern: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``words``.

    Uses Myers' bit-parallel algorithm (JACM 1999), with bit vectors as wide as the pattern.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(words, 1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        best = min(best, (distance, end))
        vert_neg = horiz_pos << 1 & diag_zero
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return best


class RandomWalkHasher:
    """LSH for ``size``-word windows, with enough walks for ``target_recall`` at ``max_edits``."""

    def __init__(self, size: int, max_edits: int, target_recall: float):
        rng = np.random.default_rng([size, max_edits])
        num_steps = 2 * size - 1
        self._coins = (
            rng.integers(2**64, size=(num_steps, MAX_WALKS, 1), dtype=np.uint64) | 1
        )
        # Sample one coordinate per segment of the walk, so they rarely land on the same word.
        shape = (MAX_WALKS, HASHES_PER_WALK, SAMPLED_COORDINATES)
        relative_positions = (
            np.arange(SAMPLED_COORDINATES) + rng.random(shape)
        ) / SAMPLED_COORDINATES
        self._coordinates = (relative_positions * num_steps).astype(int)
        self._salts = rng.integers(2**64, size=(*shape[:2], 1), dtype=np.uint64)

        originals, edited = _simulate_edited_windows(size, max_edits, rng)
        has_collision = np.zeros(CALIBRATION_TRIALS, bool)
        for walk in range(MAX_WALKS):
            walk_ids = np.array([walk])
            has_collision |= (
                self._keys(originals, walk_ids) == self._keys(edited, walk_ids)
            ).any(axis=1)
            if has_collision.mean() >= target_recall:
                self.walks = walk + 1
                return
        raise ValueError(
            f"cannot recall {target_recall} of {size} words with {max_edits} edits"
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys for each row of word hashes."""
        return self._keys(windows, np.arange(self.walks))

    def _keys(self, windows: np.ndarray, walk_ids: np.ndarray) -> np.ndarray:
        num_windows, size = windows.shape
        num_steps = len(self._coins)
        padded = np.pad(windows, ((0, 0), (0, num_steps - size))).ravel()
        positions = np.tile(np.arange(num_windows) * num_steps, (len(walk_ids), 1))
        embedded = np.empty((num_steps, len(walk_ids), num_windows), np.uint64)
        for step, multipliers in enumerate(self._coins[:, walk_ids]):
            embedded[step] = padded.take(positions)
            positions += (embedded[step] * multipliers).view(np.int64) < 0
        keys = self._salts[walk_ids]
        for coordinates in np.moveaxis(self._coordinates[walk_ids], 2, 0):
            keys = (
                keys * GOLDEN_RATIO_64
                + embedded[coordinates, np.arange(len(walk_ids))[:, None]]
            )
        return keys.reshape(-1, num_windows).T


def _simulate_edited_windows(
    size: int, num_edits: int, rng: np.random.Generator
) -> tuple:
    """Return random windows and copies with random substitutions, insertions and deletions."""
    words = rng.integers(
        1, 2**64, size=(CALIBRATION_TRIALS, size + num_edits), dtype=np.uint64
    )
    edited = words
    positions = np.arange(size + num_edits)
    for edit_position in np.sort(
        np.argsort(rng.random((CALIBRATION_TRIALS, size)))[:, :num_edits]
    ).T[::-1, :, None]:
        shift = rng.integers(-1, 2, size=(CALIBRATION_TRIALS, 1))
        source_positions = np.clip(
            positions + shift * (positions >= edit_position), 0, positions[-1]
        )
        new_words = rng.integers(
            1, 2**64, size=(CALIBRATION_TRIALS, 1), dtype=np.uint64
        )
        shifted = np.take_along_axis(edited, source_positions, axis=1)
        edited = np.where(
            (positions == edit_position) & (shift < 1), new_words, shifted
        )
    return words[:, :size], edited[:, :size]


class _WindowHashTable:
    """LSH table for the item chunks that share one window size."""

    def __init__(
        self, size: int, chunks: list[tuple], hashes: np.ndarray, target_recall: float
    ):
        self.items, self.offsets, self.ends, self.starts, allowed_edits = np.array(
            chunks
        ).T
        self.size = size
        self.edits = int(allowed_edits.max())
        self._hashing = RandomWalkHasher(size, self.edits, target_recall)
        keys = np.concatenate([keys for _, keys in self._hashed(hashes, self.starts)])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._pieces = (order // keys.shape[1]).astype(np.int32)

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (window start, chunk index) pairs that share an LSH key."""
        for batch_starts, keys in self._hashed(hashes, starts):
            flat_keys = keys.ravel()
            bucket_starts = np.searchsorted(self._keys, flat_keys)
            hits = np.flatnonzero(
                self._keys.take(bucket_starts, mode="clip") == flat_keys
            )
            bucket_ends = np.searchsorted(self._keys, flat_keys[hits], side="right")
            hit_indices, positions = list_element_indices(
                bucket_ends - bucket_starts[hits]
            )
            chunk_indices = self._pieces[bucket_starts[hits[hit_indices]] + positions]
            window_starts = batch_starts[hits[hit_indices] // keys.shape[1]]
            yield from set(zip(window_starts.tolist(), chunk_indices.tolist()))

    def _hashed(self, hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            yield batch_starts, self._hashing.keys(
                hashes[batch_starts[:, None] + np.arange(self.size)]
            )


class BenchmarkIndex:
    """Index for finding the items a text contains, with at most ``edit_share`` edits per item word.

    A multi-chunk item also matches if any complete chunk matches within the same edit ratio.
    """

    def __init__(
        self, items: pa.Array, edit_share: float, min_words: int, target_recall: float
    ):
        words = tokenize_normalized(items)
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._edit_share = edit_share
        chunks_by_size = defaultdict(list)
        for item_idx in np.flatnonzero(words.counts >= max(min_words, 1)):
            item_start, length = words.bounds[item_idx], int(
                words.bounds[item_idx + 1] - words.bounds[item_idx]
            )
            num_chunks = ceil(length / CHUNK_WORDS)
            for start, end in pairwise(
                length * i // num_chunks for i in range(num_chunks + 1)
            ):
                chunk = (
                    item_idx,
                    start,
                    end,
                    item_start + start,
                    self._allowed_edits(end - start),
                )
                chunks_by_size[_window_size(end - start)].append(chunk)
        self._classes = [
            _WindowHashTable(size, chunks, self._hashes, target_recall)
            for size, chunks in chunks_by_size.items()
        ]
        # Bigram prefilter: maps each bigram hash to a bitmask of the tables that contain it.
        self._known_pairs = np.zeros(1 << _FILTER_BITS, np.int32)
        slots = _bigram_filter_slots(self._hashes)
        for bit, table in enumerate(self._classes):
            self._known_pairs[
                slots[table.starts[:, None] + np.arange(table.size - 1)]
            ] |= (1 << bit)

    def quotations(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, edit distance, end word offset) for each matching pair.

        The distance and offset refer to the full item if it matches, else to the best chunk found.
        """
        words = tokenize_normalized(texts)
        hashes = np.pad(words.hashes(), (0, 2 * CHUNK_WORDS))
        for (text_idx, item_idx), chunk_hits in self._candidates(
            hashes, words.bounds
        ).items():
            pattern = self._hashes[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            starts = [
                start - offset
                for (offset, _), hit_starts in chunk_hits.items()
                for start in hit_starts
            ]
            matches = self._matches(pattern, text_hashes, starts)
            if not matches and len(pattern) > CHUNK_WORDS:
                for (offset, end), hit_starts in chunk_hits.items():
                    matches += self._matches(
                        pattern[offset:end], text_hashes, hit_starts
                    )
            if matches:
                yield text_idx, item_idx, *min(matches)

    def _matches(
        self, pattern: list[int], text_hashes: np.ndarray, starts: list[int]
    ) -> list[tuple]:
        """Return (edit distance, end offset) for verified matches of ``pattern`` near ``starts``."""
        matches = []
        for start, end in _candidate_ranges(starts, len(pattern)):
            start = max(start, 0)
            distance, match_end = find_closest_match(
                pattern, text_hashes[start:end].tolist()
            )
            if distance <= self._allowed_edits(len(pattern)):
                matches.append((distance, start + match_end))
        return matches

    def _allowed_edits(self, length: int) -> int:
        return int(length * self._edit_share + 1e-9)

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> dict[tuple, dict]:
        """Return LSH candidates as ``{(text index, item index): {chunk span: starts in text}}``."""
        table_masks = self._known_pairs.take(_bigram_filter_slots(hashes))
        text_indices, _ = list_element_indices(np.diff(offsets))
        candidates = defaultdict(lambda: defaultdict(list))
        for bit, table in enumerate(self._classes):
            # An edit changes at most two bigrams. A window that shares too few bigrams with the
            # items of its size cannot match, so it is skipped before embedding.
            prefix_sums = sizes_to_offsets(table_masks >> bit & 1)
            bigram_counts = (
                prefix_sums[table.size - 1 :][: len(text_indices)]
                - prefix_sums[: len(text_indices)]
            )
            starts = np.flatnonzero(bigram_counts >= table.size - 1 - 2 * table.edits)
            for start, chunk_idx in table.collisions(hashes, starts):
                text_idx = text_indices[start]
                span = (table.offsets[chunk_idx], table.ends[chunk_idx])
                candidates[text_idx, table.items[chunk_idx]][span].append(
                    start - offsets[text_idx]
                )
        return candidates


def _window_size(length: int) -> int:
    """Round ``length`` down to three significant bits, so similar lengths share a window size."""
    shift = max(length.bit_length() - 3, 0)
    return length >> shift << shift


def _bigram_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes(hashes, 2) >> 64 - _FILTER_BITS).view(np.int64)


def _candidate_ranges(starts: list[int], length: int) -> list[list[int]]:
    """Pad each candidate match by ``length`` on both sides and merge overlapping ranges."""
    ranges: list[list[int]] = []
    for start in sorted(starts):
        if ranges and start - length <= ranges[-1][1]:
            ranges[-1][1] = start + 2 * length
        else:
            ranges.append([start - length, start + 2 * length])
    return ranges
