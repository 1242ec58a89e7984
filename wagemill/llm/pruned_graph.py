"""A flat proximity graph (Vamana) over one shard's unit vectors (Subramanya et al., NeurIPS 2019).

The graph is a matrix with one row of neighbour indices per vector, padded with self-loops.
Inserts and searches are vectorised over batches, with one array row per vector.
"""

from __future__ import annotations

import numpy as np

from wagemill.llm.arrays import list_element_indices

# A candidate is pruned if it is closer to a selected neighbour than to the node by this factor
# (alpha in the paper). Values above 1 retain some long-range edges, which keeps search paths short.
PRUNING_FACTOR = 1.2

_BATCH_SIZE = 256


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to all others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Insert vectors in growing batches: search, prune the candidates, and add reverse edges."""
    num_vectors = len(vectors)
    medoid = find_medoid(vectors)
    graph = np.repeat(np.arange(num_vectors)[:, None], degree, axis=1)
    pending = np.random.default_rng(num_vectors).permutation(
        np.delete(np.arange(num_vectors), medoid)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(num_vectors - len(pending), _BATCH_SIZE // 2)]
        )
        candidates = greedy_search(
            vectors, graph, batch, np.full((len(batch), 1), medoid), beam
        )
        graph[batch] = _robust_prune(vectors, batch, candidates, degree)
        _add_reverse_edges(vectors, graph, batch)
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Beam search: expand the best unexpanded node in each query's top ``beam`` until none remain.

    Returns one row of expanded nodes per query. Rows may contain duplicates.
    """
    rows = np.arange(len(queries))[:, None]
    seen, is_expanded = np.zeros((2, len(queries), len(vectors)), bool)
    nodes = entry_points[:, :0]
    scores = np.empty((len(queries), 0), np.float32)
    expanded, candidates = [], entry_points
    while True:
        unseen = np.nonzero(~seen[rows, candidates])
        seen[rows, candidates] = True
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[unseen] = pair_similarities(
            vectors, queries[unseen[0]], candidates[unseen]
        )
        nodes = np.hstack([nodes, candidates])
        scores = np.hstack([scores, candidate_scores])
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        nodes = nodes[rows, top_k]
        scores = scores[rows, top_k]

        is_open = ~is_expanded[rows, nodes] & (scores > -np.inf)
        if not is_open.any():
            return np.hstack(expanded)
        expanded.append(nodes[rows, is_open.argmax(axis=1, keepdims=True)])
        is_expanded[rows, expanded[-1]] = True
        candidates = graph[expanded[-1][:, 0]]


def range_search(
    vectors: np.ndarray, graph: np.ndarray, min_similarity: float, beam: int
) -> np.ndarray:
    """Return a symmetric boolean matrix of the pairs found with at least ``min_similarity``.

    Each search starts from both the medoid and the query's own node. It then expands every node
    within range, following edges in both directions, with no limit on the number of results.
    """
    num_vectors = len(vectors)
    adjacency = np.zeros((num_vectors, num_vectors), np.float32)
    adjacency[np.arange(num_vectors)[:, None], graph] = 1
    adjacency += adjacency.T
    medoid = find_medoid(vectors)
    in_range = np.zeros((num_vectors, num_vectors), bool)
    for queries in np.array_split(
        np.arange(num_vectors), num_vectors // _BATCH_SIZE + 1
    ):
        entry_points = np.column_stack([np.full(len(queries), medoid), queries])
        active, visited = np.zeros((2, len(queries), num_vectors), bool)
        np.put_along_axis(
            active, greedy_search(vectors, graph, queries, entry_points, beam), True, 1
        )
        while active.any():
            rows, nodes = np.nonzero(active)
            visited |= active
            active[rows, nodes] = (
                pair_similarities(vectors, queries[rows], nodes) >= min_similarity
            )
            in_range[queries] |= active
            frontier = np.flatnonzero(active.any(axis=0))
            active = (
                active[:, frontier].astype(np.float32) @ adjacency[frontier] > 0
            ) & ~visited
    np.fill_diagonal(in_range, False)
    return in_range | in_range.T


def pair_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the inner product of each pair of vectors indexed by ``left`` and ``right``."""
    products = np.empty(len(left), vectors.dtype)
    chunk_size = max(1, (1 << 17) // vectors.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    return products


def _robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate and prune those it makes redundant."""
    rows = np.arange(len(nodes))
    candidate_vectors = vectors[candidates]
    # Both arrays hold half the squared Euclidean distance.
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    distances = 1 - (candidate_vectors @ vectors[nodes][:, :, None])[:, :, 0]
    distances[candidates == nodes[:, None]] = np.inf
    neighbours = []
    for _ in range(degree):
        nearest = distances.argmin(axis=1)
        neighbours.append(
            np.where(
                distances[rows, nearest] < np.inf, candidates[rows, nearest], nodes
            )
        )
        is_redundant = (
            PRUNING_FACTOR**2 * pairwise_distances[rows, nearest] <= distances
        )
        distances[is_redundant | (candidates == neighbours[-1][:, None])] = np.inf
    return np.column_stack(neighbours)


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray
) -> None:
    """Re-prune each neighbour of the new nodes, adding its nearest incoming edges as candidates."""
    degree = graph.shape[1]
    sources = np.repeat(batch, degree)
    targets = graph[batch].ravel()
    order = np.lexsort((-pair_similarities(vectors, sources, targets), targets))
    nodes, counts = np.unique(targets, return_counts=True)
    rows, ranks = list_element_indices(counts)
    incoming = np.repeat(nodes[:, None], min(counts.max(), degree), axis=1)
    incoming[rows[ranks < degree], ranks[ranks < degree]] = sources[order][
        ranks < degree
    ]
    for chunk in np.array_split(np.arange(len(nodes)), len(nodes) // _BATCH_SIZE + 1):
        candidates = np.hstack([graph[nodes[chunk]], incoming[chunk]])
        graph[nodes[chunk]] = _robust_prune(vectors, nodes[chunk], candidates, degree)
