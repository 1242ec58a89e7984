"""An FM-index over the passages of one shard, with vectorized search across query passages.

The Burrows-Wheeler transform and the owner of each suffix are stored in bit-packed wavelet trees,
using the wavelet matrix layout of Claude and Navarro (SPIRE 2012). Neither the text nor its suffix
array is retained. Matching statistics follow Ohlebusch, Gog and Kügel (SPIRE 2010).
"""

from __future__ import annotations

import numpy as np

from wagemill.llm.arrays import sizes_to_offsets, list_element_indices

_LOW_BIT_MASKS = (1 << np.arange(32, dtype=np.int64)) - 1


class _BitVector:
    """Bit vector with rank support. Each 32-bit block is stored with the count of preceding ones."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 32 - len(bits) % 32))
        packed = np.packbits(padded, bitorder="little").view("<u4")
        block_ranks = sizes_to_offsets(np.bitwise_count(packed))
        self._blocks = block_ranks[:-1] << 32 | packed
        self.zeros = len(bits) - int(block_ranks[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        blocks = self._blocks.take(positions >> 5)
        return (blocks >> 32) + np.bitwise_count(
            blocks & _LOW_BIT_MASKS.take(positions & 31)
        )


class WaveletTree:
    """Wavelet tree over integers from 0 to ``highest``. ``ranges`` has two rows: starts and ends."""

    def __init__(self, values: np.ndarray, highest: int):
        alphabet = np.arange(highest + 1)
        self._levels = []
        for shift in reversed(range(highest.bit_length())):
            bits = values & (1 << shift) != 0
            self._levels.append((1 << shift, _BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the corresponding position."""
        return self._descend(values, positions) - self._leaf_starts[values]

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. The result is undefined for an empty range."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.ones_before(ranges)
            zeros = ranges - ones
            all_ones = zeros[0] == zeros[1]
            min_values += all_ones * bit
            ranges = zeros + all_ones * (level.zeros + ones - zeros)
        return min_values

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            ones = level.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (values & bit != 0) * (level.zeros + ones - zeros)
        return positions


class FMIndex:
    """FM-index over passages of ``symbols`` from 1 to ``highest``, each with a 0-based owner id."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray, highest: int
    ):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(text)
        passage_indices, _ = list_element_indices(np.diff(offsets) + 1)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], highest)
        self._owners = WaveletTree(
            owners.astype(np.int32)[passage_indices[suffix_array]], int(owners.max())
        )
        self._first_rows = sizes_to_offsets(np.bincount(text, minlength=highest + 1))
        self._common = np.pad(lcp, 1, constant_values=-1)
        next_smaller = self._size - _previous_smaller_indices(self._common[::-1])[::-1]
        self._enclosing = np.stack(
            [_previous_smaller_indices(self._common), next_smaller]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each symbol of the query passages.

        A query only matches indexed passages whose owner id is below its ``owner_limits`` entry.
        Uses backward search: a match is extended by one symbol where possible, and otherwise
        shortened to its longest prefix with more occurrences (the parent LCP interval).
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        lengths = np.zeros(len(positions), np.int32)
        ranges = np.tile([[0], [self._size]], len(positions))
        while (is_active := positions >= starts).any():
            positions = positions[is_active]
            starts = starts[is_active]
            owner_limits = owner_limits[is_active]
            lengths = lengths[is_active]
            ranges = ranges.compress(is_active, axis=1)

            preceding_symbols = symbols[positions]
            extended_ranges = self._first_rows[
                preceding_symbols
            ] + self._transform.rank(preceding_symbols, ranges)
            can_extend = (extended_ranges[0] < extended_ranges[1]) & (
                self._owners.minimum(extended_ranges) < owner_limits
            )
            lcp_indices = np.where(
                self._common[ranges[0]] >= self._common[ranges[1]], *ranges
            )
            at_root = lengths == 0
            parent_ranges = np.where(
                at_root, ranges, self._enclosing.take(lcp_indices, axis=1)
            )

            ranges = np.where(can_extend, extended_ranges, parent_ranges)
            lengths = np.where(
                can_extend, lengths + 1, np.maximum(self._common[lcp_indices], 0)
            )
            statistics[positions] = lengths
            positions = positions - (can_extend | at_root)
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 terminates a passage and acts as a unique sentinel, so comparisons never cross passages.
    """
    sentinel_counts = np.cumsum(text == 0)
    ranks = [
        np.where(text == 0, sentinel_counts, text + sentinel_counts[-1]).astype(
            np.int32
        )
    ]
    while True:
        width = 1 << (len(ranks) - 1)
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-width] |= ranks[-1][width:]
        suffix_array = np.argsort(keys)
        is_new_rank = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)

    lcp = np.zeros(len(text) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << level
    return suffix_array, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value. The first and last values must be lowest."""
    previous = np.arange(len(values), dtype=np.int32) - 1
    unresolved = np.arange(1, len(values) - 1)
    while len(
        unresolved := unresolved[values[previous[unresolved]] >= values[unresolved]]
    ):
        previous[unresolved] = previous[previous[unresolved]]
    return previous
