"""Test benchmark matching against a reference dynamic-programming edit distance."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edited, create_df, random_text, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from wagemill.llm.edit_search import BenchmarkIndex, find_closest_match

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(item: list, words: list) -> tuple[int, int]:
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row), row.index(min(row))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, words):
    assert find_closest_match(item, words) == reference_edit_distance(item, words)


def test_index_matches_brute_force_search():
    rng = random.Random(1)
    items = [random_text(rng, size) for size in (5, 9, 14, 23, 37, 70)]
    texts = [
        f"{random_text(rng, rng.choice([0, 20]))} {edited(rng, item, num_edits)} {random_text(rng, num_edits)}"
        for item in items
        for num_edits in (0, 1, 2, 4)
    ]
    expected = [
        (text_idx, item_idx, *match)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(map(str.split, items))
        if (match := reference_edit_distance(item, text.split()))[0] <= len(item) // 5
    ]
    index = BenchmarkIndex(
        pa.array(items), edit_share=0.2, min_words=5, target_recall=0.999
    )
    assert sorted(index.quotations(pa.array(texts))) == expected


@pytest.mark.parametrize("size", [10, 19, 40, 63, 200])
def test_reaches_target_recall_at_max_edits(size):
    rng = random.Random(size)
    items = [random_text(rng, size) for _ in range(200)]
    texts = [
        f"{random_text(rng, 9)} {edited(rng, item, size // 5)} {random_text(rng, 9)}"
        for item in items
    ]
    index = BenchmarkIndex(
        pa.array(items), edit_share=0.2, min_words=5, target_recall=0.97
    )
    matches = [
        (text_idx, item_idx)
        for text_idx, item_idx, *_ in index.quotations(pa.array(texts))
    ]
    assert all(text_idx == item_idx for text_idx, item_idx in matches) and len(
        matches
    ) >= 0.97 * len(items)


def test_one_full_chunk_of_long_item_counts_as_match():
    rng = random.Random(4)
    item = random_text(rng, 300).split()

    def edit_second_chunk(num_edits: int) -> list[str]:
        return [*item[60:100], *["changed"] * num_edits, *item[100 + num_edits : 120]]

    excerpts = [
        item[:200],
        item[100:],
        edit_second_chunk(12),
        edit_second_chunk(13),
        item[70:100],
        item,
    ]
    texts = [
        f"{random_text(rng, 20, 'fr')} {' '.join(excerpt)} {random_text(rng, 20, 'fr')}"
        for excerpt in excerpts
    ]
    index = BenchmarkIndex(
        pa.array([" ".join(item)]), edit_share=0.2, min_words=5, target_recall=0.99
    )
    assert sorted(index.quotations(pa.array(texts))) == [
        (0, 0, 0, 80),
        (1, 0, 0, 100),
        (2, 0, 12, 80),
        (5, 0, 0, 320),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(2)
    en_item = random_text(rng, 20)
    fr_item = random_text(rng, 30, "fr")
    clean_text = random_text(rng, 100)
    reformatted = "“" + fr_item.upper().replace(" ", ",\n") + "”"
    items = [
        (7, en_item),
        (3, en_item),
        (None, fr_item),
        (4, None),
        (5, ""),
        (6, clean_text[:9]),
    ]
    benchmark = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    long_text = f"{random_text(rng, 200_000)} {en_item}"
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, long_text),
        (5, reformatted),
        (5, reformatted),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (6, en_item), (6, clean_text), (None, en_item)])
    )

    matches_df = find_benchmark_matches(docs, benchmark, share_bytes=700)
    assert collect_sorted_tuples(matches_df.drop("version")) == [
        (4, 3, 0, 200_020),
        (5, None, 0, 30),
        (5, None, 0, 30),
        (6, 3, 0, 20),
        (None, 3, 0, 20),
    ]
    report_df = build_contamination_report(docs, benchmark)
    assert collect_sorted_tuples(report_df, "doc_id", "contaminated", "n_items") == [
        *((doc_id, False, 0) for doc_id in (1, 2, 3)),
        *((doc_id, True, 1) for doc_id in (4, 5, 6, None)),
    ]
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == [
        *rows[:3],
        (6, clean_text),
    ]


def test_empty_documents_or_benchmark_yield_no_matches(spark):
    text = random_text(random.Random(3), 20)
    assert (
        drop_contaminated(
            create_df(spark, [(1, text)]), create_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert build_contamination_report(
        create_df(spark, []), create_df(spark, [(1, text)], BENCHMARK_SCHEMA)
    ).isEmpty()
