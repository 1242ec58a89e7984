"""Test graph-based similarity search against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.support import reference_components, create_df, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm import embedding_dedup
from wagemill.llm.embedding_dedup import RecallNotReachedError, cluster_embeddings
from wagemill.llm.pruned_graph import build_graph, range_search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_duplicates(
    num_base: int, num_pairs: int, cluster_size: int
) -> np.ndarray:
    """Generate random vectors, neighbours at cosine ~0.93 for some, and a near-duplicate cluster."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(num_base, 64))
    neighbours = vectors[:num_pairs] + 0.37 * rng.normal(size=(num_pairs, 64))
    near_duplicates = vectors[-1] + 0.12 * rng.normal(size=(cluster_size, 64))
    return normalize_vectors(
        rng.permutation(np.vstack([vectors, neighbours, near_duplicates]))
    )


def test_range_search_has_high_recall_and_no_false_positives():
    vectors = make_vectors_with_duplicates(600, 200, 200)
    expected = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    actual = range_search(
        vectors, build_graph(vectors, degree=16, beam=24), 0.93, beam=24
    )
    assert not (actual & ~expected).any()
    has_neighbours = expected.any(axis=1)
    assert (
        actual.sum(axis=1)[has_neighbours] / expected.sum(axis=1)[has_neighbours]
    ).mean() >= 0.99


def test_reaches_audited_recall_with_overlapping_shards_and_split_cluster(spark):
    vectors = make_vectors_with_duplicates(400, 150, 250)
    labels = np.arange(len(vectors)) % 7 // 6
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = collect_sorted_tuples(
        cluster_embeddings(create_df(spark, rows, EMBEDDINGS_SCHEMA), shard_size=128)
    )

    true_pairs = np.triu((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels), 1)
    roots, degrees = np.array(
        list(
            reference_components(range(len(vectors)), np.argwhere(true_pairs)).values()
        )
    ).T
    ids, n_links, components, is_kept, recalls = map(np.array, zip(*actual))
    recall = min(
        n_links.sum() / degrees.sum(),
        np.mean(n_links[degrees > 0] / degrees[degrees > 0]),
    )
    assert recalls == pytest.approx(recall) and recall >= 0.97
    assert (n_links <= degrees).all() and (components >= roots).all()
    assert (
        np.mean(components == roots) >= 0.99 and (is_kept == (ids == components)).all()
    )


def test_recall_audit_continues_until_rare_missed_edge_is_detected(spark, monkeypatch):
    ids = [
        row.id
        for row in spark.range(40)
        .selectExpr("id", "xxhash64(id) h")
        .sort("h")
        .collect()
    ]
    vectors = np.eye(40)
    vectors[-1] = vectors[-2] + 0.1 * vectors[-1]
    embeddings = create_df(
        spark, zip(ids, vectors.tolist(), [0] * 40), EMBEDDINGS_SCHEMA
    )
    empty_search_df = create_df(spark, [], "vec_id long, links long, root long")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_search_df)
    with pytest.raises(RecallNotReachedError):
        cluster_embeddings(embeddings, audited=16)


def test_audited_recall_is_null_without_similar_pairs(spark):
    rows = zip(range(5), np.eye(5).tolist(), [0] * 5)
    clusters_df = cluster_embeddings(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert (
        collect_sorted_tuples(clusters_df, "n_links", "audited_recall")
        == [(0, None)] * 5
    )


def test_handles_edge_case_rows(spark):
    duplicates = [
        (1, [1, 2], 0),
        (2, [1, 2], 0),
        (3, [1e300, 2e300], 0),
        (4, [1.1, 2], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    singletons = [
        (5, [1, 2], 1),
        (6, [1, 2], None),
        (7, [1, 2], None),
        (8, [1, 2, 0], 0),
    ]
    singletons += [
        (9, [-1, -2], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)),
    ]
    rows = [*duplicates, duplicates[0], (4, None, 0), *singletons, (None, [1, 2], 0)]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted_tuples(clusters_df.drop("audited_recall")) == [
        *((vec_id, 3, 1, vec_id == 1) for vec_id, *_ in duplicates),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
