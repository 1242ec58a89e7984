"""Test the FM-index and substring deduplication against brute-force implementations."""

import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edited, create_df, random_text, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm import jobs, substring_dedup
from wagemill.llm.arrays import sizes_to_offsets
from wagemill.llm.fm_index import FMIndex
from wagemill.llm.substring_dedup import remove_repeated_passages

passages_strategy = st.lists(
    st.tuples(st.text("123", min_size=1, max_size=40), st.integers(0, 4)),
    min_size=1,
    max_size=5,
)


def build_index_inputs(passages: list[tuple[str, int]]) -> tuple:
    texts, doc_ids = zip(*passages)
    symbols = np.array([int(digit) for digit in "".join(texts)])
    return symbols, sizes_to_offsets([len(text) for text in texts]), np.array(doc_ids)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(passages_strategy, passages_strategy)
def test_matching_statistics_return_longest_match_in_lower_doc_ids(indexed, queries):
    expected = [
        max(
            length
            for length in range(len(text) - start + 1)
            if not length
            or any(
                doc_id < query_id and text[start : start + length] in passage
                for passage, doc_id in indexed
            )
        )
        for text, query_id in queries
        for start in range(len(text))
    ]
    index = FMIndex(*build_index_inputs(indexed), highest=3)
    assert index.matching_statistics(*build_index_inputs(queries)).tolist() == expected


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, retained words, removed word count) for each row, ordered by ID."""
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, retained_words, len(removed_positions)))
    return results


@pytest.mark.parametrize(("window", "anchor_holders"), [(50, 6), (4, 2)])
def test_dedup_of_frequent_and_rare_passages_matches_brute_force(
    spark, window, anchor_holders
):
    rng = random.Random(window)
    article = random_text(rng, 700)
    footer = random_text(rng, 60)
    full_window = random_text(rng, window)
    too_short = random_text(rng, window - 1)
    texts = [
        *(edited(rng, article, n % 4 * 3) for n in range(20)),
        *(
            f"{random_text(rng, rng.randrange(300))} {footer} {random_text(rng, n)}"
            for n in range(30)
        ),
        *(
            f"{random_text(rng, 230 + 5 * n)} {(full_window, too_short)[n % 2]} y{n}"
            for n in range(6)
        ),
        *("la " * count for count in (400, 60, 3)),
        random_text(rng, 80) * 3,
    ]
    rows = list(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    # The last document repeats a frequent passage several times, always in the same context.
    rows.append((10**12, f"{random_text(rng, 68)} {footer} " * 5))
    result_df = remove_repeated_passages(
        create_df(spark, rows),
        window=window,
        anchor_holders=anchor_holders,
        shard_words=5000,
    )
    assert [
        (i, text.split(), n) for i, text, n in collect_sorted_tuples(result_df)
    ] == brute_force_dedup(rows, window)


def test_frequent_passage_in_many_contexts_is_not_shuffled_per_window(
    spark, monkeypatch
):
    rng = random.Random(7)
    boilerplate = random_text(rng, 60)
    rows = [
        (n, f"{random_text(rng, 40)} {boilerplate} {random_text(rng, 40)}")
        for n in range(400)
    ]
    anchor_row_counts = []
    map_texts = substring_dedup.map_texts

    def spy_map_texts(*args):
        mapped_df = map_texts(*args)
        if "anchor" in mapped_df.columns:
            anchor_row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(substring_dedup, "map_texts", spy_map_texts)
    result_df = remove_repeated_passages(create_df(spark, rows))
    assert [
        (i, text.split(), n) for i, text, n in collect_sorted_tuples(result_df)
    ] == brute_force_dedup(rows, 50)
    assert 0 < sum(anchor_row_counts[1:]) < 20 * len(rows)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    shared = random_text(rng, 50)
    other = random_text(rng, 50)
    long_text = random_text(rng, 120_000)
    rows = [
        (1, None),
        (2, " "),
        (3, shared),
        (3, shared),
        (3, f"{shared} z"),
        (None, other),
    ]
    rows += [
        (4, f" a\n{shared}\n\nb  c"),
        (5, other),
        (6, long_text),
        (7, f"{long_text} end"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows))
    )
    assert collect_sorted_tuples(result_df) == [
        *(
            (1, "", 0),
            (2, " ", 0),
            (3, shared, 0),
            (3, shared, 0),
            (3, f"{shared} z", 0),
        ),
        *((4, " a\nb  c", 50), (5, other, 0), (6, long_text, 0), (7, "end", 120_000)),
        (None, other, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    data_dir = sample_dir / "sf0.001"
    table = pq.read_table(data_dir / "documents.parquet").to_pydict()
    assert collect_sorted_tuples(jobs.repeated_passages(spark, str(data_dir))) == [
        (
            doc_id,
            len(retained_words) + num_removed,
            num_removed,
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words, num_removed in brute_force_dedup(
            list(zip(table["doc_id"], table["text"])), 50
        )
    ]
