"""Test source mixing: exact quotas, disjoint blocks, and shards distributed as in a global shuffle."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_df, random_text, with_conflicting_columns
from tests.support.data import collect_dicts, collect_sorted_tuples
from wagemill.llm import jobs, mixing


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 5, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 9}
    assert mixing.allocate_word_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 80,
        "c": 100,
        "d": 0,
        None: 0,
    }
    assert sum(mixing.allocate_word_budget(sizes, weights, 10**6, 2).values()) == 2100


def test_shard_tree_splits_quotas_exactly_with_random_shuffle_variance():
    quotas = np.array([30_000, 9_000, 1_000, 0])
    leaves = list(
        mixing.iter_descendants((0, 1000, quotas, 0 * quotas), levels=10, seed=1)
    )
    shards, _, counts, offsets = map(np.array, zip(*leaves))
    assert shards.tolist() == list(range(1000))
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 40).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    proportions = quotas / quotas.sum()
    assert counts.var(axis=0) == pytest.approx(
        40 * proportions * (1 - proportions), rel=0.15
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(count):
    indices = np.arange(count)
    permuted = mixing.permute_indices(indices, np.full(count, count), np.full(count, 7))
    assert sorted(permuted) == list(indices)
    assert count < 16 or (permuted != indices).mean() > 0.7


def test_shards_meet_targets_with_whole_documents_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["rare"] * 20 + [None] * 30 + ["unwanted"] * 5
    rows = [
        (i, random_text(rng, rng.randint(1, 40)), "en", source)
        for i, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], (None, "a b", None, "rare")])
    )
    targets = {"hot": 2500.4, "rare": 1000, None: 600}

    def collect_mix(docs):
        inventory = mixing.build_inventory(docs)
        samples = mixing.sample_mix(inventory, targets, block_words=10, shard_blocks=4)
        return collect_sorted_tuples(
            mixing.materialize_mix(docs, inventory, samples),
            *("shard", "position", "doc_id", "source", "text", "size"),
        )

    mix_rows = collect_mix(docs)
    assert mix_rows == collect_mix(docs.repartition(5))
    word_counts, next_position = Counter(), Counter()
    for shard, position, doc_id, source, text, conflicting_value in mix_rows:
        assert position == next_position[shard] and conflicting_value == "size"
        assert doc_id is None or rows[doc_id][1] == text
        word_counts[source] += len(text.split())
        next_position[shard] += 1
    inventory = mixing.build_inventory(docs)
    partial_df = (
        mixing.sample_mix(inventory, targets)
        .filter("taken < size")
        .select("document", "taken")
    )
    partial_df = partial_df.join(inventory.documents, "document")
    excess_words = collect_sorted_tuples(
        partial_df.selectExpr("source", "size - taken AS rest")
    )
    assert len(excess_words) == len(dict(excess_words))
    word_counts.subtract(dict(excess_words))
    assert word_counts == {"hot": 2500, "rare": 1000, None: 600}
    assert 64 < max(next_position) < 103
    sample_counts = Counter(row[2] for row in mix_rows if row[3] == "rare")
    assert (
        len(sample_counts) == 21
        and max(sample_counts.values()) - min(sample_counts.values()) <= 1
    )


def test_document_crossing_word_target_is_not_truncated(spark):
    text = random_text(random.Random(2), 100)
    docs = create_df(spark, [(1, text, "en", "a")]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    inventory = mixing.build_inventory(docs)
    mix_df = mixing.materialize_mix(
        docs, inventory, mixing.sample_mix(inventory, {"a": 30})
    )
    [(actual_text, n_chars)] = collect_sorted_tuples(mix_df, "text", "n_chars")
    assert len(actual_text.split()) == 100 and (actual_text, n_chars) == (
        text,
        len(text),
    )


def test_default_mix_reports_every_input_row(spark, tmp_path):
    rows = [(1, "a b c d", None, "b"), (1, "a b c d", None, "b"), (2, None, None, "b")]
    rows += [
        (3, "x " * 100_000, None, "B"),
        (4, "y\n" * 100_000),
        (None, "", None, "é"),
    ]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    # "B" and the null source both have weight 5, so they split the 300,012-word budget less "b"'s share.
    columns = "doc_id", "size", "source_size", "target", "taken"
    assert collect_sorted_tuples(jobs.source_mix(spark, str(tmp_path)), *columns) == [
        *((1, 4, 8, 16, 8), (1, 4, 8, 16, 8), (2, 0, 8, 16, 0)),
        *(
            (3, 100_000, 100_000, 149_998, 149_998),
            (4, 100_000, 100_000, 149_998, 149_998),
        ),
        (None, 0, 0, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, [])
    inventory = mixing.build_inventory(docs)
    assert not collect_dicts(
        mixing.materialize_mix(docs, inventory, mixing.sample_mix(inventory, {}))
    )
