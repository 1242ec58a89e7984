"""Test the Chosen Path similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    reference_components,
    edited,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.data import collect_sorted_tuples
from wagemill.llm.jaccard_join import (
    drop_near_duplicates,
    plan_search,
    cluster_near_duplicates,
)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {doc_id: build_shingles(text.split()) for doc_id, text in texts.items()}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (i, root, degree, i == root)
        for i, (root, degree) in reference_components(shingles, edges).items()
    )


def test_clusters_and_edge_counts_match_brute_force(spark):
    rng = random.Random(1)
    article = random_text(rng, 150)
    boilerplate = random_text(rng, 25)
    edit_chain = [random_text(rng, 200)]
    while len(edit_chain) < 12:
        edit_chain.append(edited(rng, edit_chain[-1], 3))
    unique_words = [f"w{i}" for i in range(55)]
    texts = [
        *(edited(rng, article, rng.randrange(4)) for _ in range(90)),
        *(f"{boilerplate} {random_text(rng, 60)}" for _ in range(60)),
        *(f"{boilerplate} {edit_chain[0][:size]}" for size in (200, 205, 400)),
        *edit_chain,
        # Jaccard similarity is exactly 0.8 for the first two, and just below for the first and last.
        *(" ".join(unique_words[:size]) for size in (44, 54, 55)),
        *("one", "one", " one\n", "One", "one two", "la " * 9, "la " * 900),
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        create_df(spark, texts_by_id.items()), bucket_sets=16
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(texts_by_id)


def test_keeps_one_row_per_cluster_and_handles_edge_case_rows(spark):
    rng = random.Random(2)
    short_text = random_text(rng, 30)
    long_text = random_text(rng, 150_000)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, short_text),
        (7, long_text),
        (9, "a"),
    ]
    expected += [(None, short_text), (None, short_text)]
    duplicates = [
        (5, short_text),
        (6, short_text),
        (8, edited(rng, long_text, 50)),
        (9, "b"),
    ]
    docs = with_conflicting_columns(create_df(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_df(spark, [])).isEmpty()


def test_higher_target_recall_requires_more_runs():
    low_runs, mid_runs, high_runs = (
        plan_search(0.8, recall).runs for recall in (0.9, 0.999, 0.99999)
    )
    assert low_runs < mid_runs < high_runs
    assert plan_search(1, 0.99999).runs == 1
    with pytest.raises(ValueError):
        plan_search(0.8, 1)
