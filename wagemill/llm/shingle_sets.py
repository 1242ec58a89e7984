"""Batch transforms for the Jaccard join: MinHash shingle sets and compare them within buckets."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wagemill.llm.arrays import (
    matrix_to_list_array,
    sizes_to_offsets,
    list_element_indices,
    ngram_hashes,
    label_connected_components,
    run_offsets,
    mix_hash64,
)
from wagemill.llm.text import split_words

# MinHash signature length: each value is a set's minimum shingle hash under one hash function.
# Two sets agree at a given position with a probability equal to their Jaccard similarity.
NUM_MINHASHES = 128

_HASH_MULTIPLIERS = (
    mix_hash64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MAX_MATRIX_CELLS = 1 << 22


def signatures(shingle_words: int, rows: pa.RecordBatch) -> list:
    """Return each text's id, set fingerprint, set size, MinHashes and 8-bit MinHash sketch."""
    sets = _build_shingle_sets(rows["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.zeros((len(sets), NUM_MINHASHES), np.uint32)
    minhashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    sketches = [row.tobytes() for row in minhashes.astype(np.uint8)]
    return [
        rows["doc_id"],
        _fingerprint_sets(sets),
        sizes,
        matrix_to_list_array(minhashes.view(np.int32)),
        sketches,
    ]


def whole_sets(shingle_words: int, rows: pa.RecordBatch) -> list:
    """Return each text's set fingerprint and the 64-bit hashes of all its shingles."""
    sets = _build_shingle_sets(rows["text"], shingle_words)
    return [_fingerprint_sets(sets), [shingles.tobytes() for shingles in sets]]


def compare_sketches(least_agreement: int, rows: pa.RecordBatch) -> list:
    """Compare sketches pairwise within each group and cluster the similar ones.

    A group is one ``part`` of a bucket, or two parts to be compared with each other. Returns one
    row per cluster member: the cluster's hash and minimum id, and the member's id and size.
    """
    ids, part, other = (rows[name].to_numpy() for name in ("set_id", "part", "other"))
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(
        -1, NUM_MINHASHES
    )
    group_offsets = run_offsets(rows["group"].to_numpy())
    group_ends = np.repeat(group_offsets[1:], np.diff(group_offsets))

    pairs = []
    active = np.arange(len(ids), dtype=np.int32)
    for gap in count(1):
        active = active[active + gap < group_ends[active]]
        left = active[other[active] == part[active + gap]]
        agreement = (sketches[left] == sketches[left + gap]).sum(axis=1, dtype=np.uint8)
        left = left[agreement >= least_agreement]
        pairs.append(np.stack([left, left + gap]))
        if not len(active):
            break
    roots = label_connected_components(len(ids), *np.hstack(pairs))

    cluster_hashes = np.zeros(len(ids), np.uint64)
    min_ids = ids.copy()
    np.add.at(cluster_hashes, roots, mix_hash64(~ids.view(np.uint64)))
    np.minimum.at(min_ids, roots, ids)
    members = np.flatnonzero(np.bincount(roots)[roots] > 1)
    clusters = roots[members]
    sizes = rows["size"].take(members)
    return [
        cluster_hashes[clusters].view(np.int64),
        min_ids[clusters],
        ids[members],
        sizes,
    ]


def compare_sets(threshold: float, rows: pa.RecordBatch) -> list:
    """Compare sets by exact Jaccard similarity, within one ``part`` or between two.

    Rows must be sorted by id. Returns one row per set with a match: its id, the number of
    documents it matches, and the minimum id in its connected component.
    """
    ids, part, other = (rows[name].to_numpy() for name in ("set_id", "part", "other"))
    sets = [np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = _intersection_sizes(sets, sizes)
    adjacency = (overlap / (sizes[:, None] + sizes - overlap) >= threshold) & (
        other[:, None] == part
    )
    np.fill_diagonal(adjacency, False)
    match_counts = adjacency @ rows["copies"].to_numpy()
    roots = label_connected_components(len(ids), *np.nonzero(adjacency))
    return [
        ids[match_counts > 0],
        match_counts[match_counts > 0],
        ids[roots[match_counts > 0]],
    ]


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    # Zero-pad each text so that a short one still yields a shingle and no shingle spans two texts.
    starts = words.bounds + np.arange(len(texts) + 1) * width
    text_indices, positions = list_element_indices(words.counts)
    padded = np.zeros(starts[-1], np.uint64)
    padded[starts[text_indices] + positions] = words.hashes()
    hashes = ngram_hashes(padded, width)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


def _fingerprint_sets(sets: list[np.ndarray]) -> list[bytes | None]:
    return [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
    ]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, using only shingles found in several sets."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    freqs = np.diff(run_offsets(shingles[order]))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(freqs > 1, freqs)
    ]
    columns, _ = list_element_indices(freqs[freqs > 1])

    overlap = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(
        run_offsets(columns // (_MAX_MATRIX_CELLS // len(sets)))
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - columns[start]] = 1
        overlap += incidence @ incidence.T
    return overlap
