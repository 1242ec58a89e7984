"""Test the array helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_components
from wagemill.llm.arrays import label_connected_components, sliding_window_reduce
from wagemill.llm.text import split_words

property_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@property_settings
@given(
    st.lists(st.text("ab\x00é\xa0 \t\n\x0b\x1c", max_size=40), min_size=1, max_size=5)
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    actual = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert [
        actual.data[start:end].decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == all_words
    assert actual.counts.tolist() == [len(words) for words in expected]
    hashes = actual.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@property_settings
@given(st.lists(st.integers(0, 99), max_size=30), st.integers(1, 12))
def test_sliding_window_minimum_matches_reference(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_reduce(np.array(values, int), width, np.minimum).tolist()
        == expected
    )


@property_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_components_are_labelled_with_minimum_node_id(edges):
    roots = label_connected_components(20, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == [
        root for root, _ in reference_components(range(20), edges).values()
    ]
