"""Test prefix token counts against the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import create_df, random_text, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm import jobs, token_counts
from wagemill.llm.prefix_counter import PrefixTokenCounter

FRAGMENTS = [
    *(
        "a",
        "the",
        "inter",
        "nation",
        "al",
        "ing",
        "Q",
        "12",
        ".",
        "--",
        "=",
        "\\",
        "<s>",
        "<0x0A>",
    ),
    *(" ", "   ", "\N{LOWER ONE EIGHTH BLOCK}", "\n", ";\r", "\t", "\x00", "\xa0"),
    *(
        "é",
        "ß",
        "при",
        "中文",
        "\N{GRINNING FACE}",
        "\U00013000",
        "\N{REPLACEMENT CHARACTER}",
    ),
]


@pytest.fixture(scope="module")
def model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(model):
    tokenizer = SentencePieceProcessor(model_file=str(model))
    return lambda text: len(tokenizer.encode(text))


@pytest.fixture(
    scope="module", params=[0, 2, 10**6], ids=["together", "both_ways", "alone"]
)
def counter(model, request) -> PrefixTokenCounter:
    return PrefixTokenCounter(model.read_bytes(), few_stretches=request.param)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_prefix_counts_match_sentencepiece(counter, count, texts):
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.prefix_counts(texts).to_pylist() == expected


@pytest.mark.parametrize("unit", ["a", " ", "-", "ab", "=\n", "hah"])
def test_long_runs_are_counted_exactly(counter, count, unit):
    text = unit * 300
    (counts,) = counter.prefix_counts([text]).to_pylist()
    assert counts == [count(text[:end]) for end in range(len(text) + 1)]


def test_very_long_run_in_ordinary_text_is_counted_exactly(model, count):
    text = f"{random_text(random.Random(3), 500)} {'-' * 100_000} {'ab' * 50_000}"
    (counts,) = PrefixTokenCounter(model.read_bytes()).prefix_counts([text]).to_pylist()
    end_offsets = [*range(0, len(text), 19_997), len(text)]
    assert [counts[end] for end in end_offsets] == [
        count(text[:end]) for end in end_offsets
    ]


def test_token_budget_queries_use_precomputed_counts(spark, model, count):
    texts = [
        None,
        "",
        " ",
        "internationalisation of the nation",
        random_text(random.Random(1), 30),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "x")]
    counts_df = token_counts.compute_prefix_token_counts(
        with_conflicting_columns(create_df(spark, rows)), model
    )
    result_df = counts_df.select(
        "doc_id",
        token_counts.total_tokens().alias("total"),
        token_counts.count_prefix_tokens(10).alias("of_ten"),
        *(
            token_counts.truncate_to_token_budget(budget).alias(f"within_{budget}")
            for budget in (0, 1, 4)
        ),
    )

    def build_expected_row(doc_id, text):
        prefixes = [text[:end] for end in range(len(text) + 1)]
        truncated_texts = [
            max((p for p in prefixes if count(p) <= n), key=len) for n in (0, 1, 4)
        ]
        return doc_id, count(text), count(text[:10]), *truncated_texts

    assert sorted(collect_sorted_tuples(result_df), key=repr) == sorted(
        (build_expected_row(doc_id, text or "") for doc_id, text in rows), key=repr
    )


def test_empty_input_returns_no_counts(spark, model):
    assert token_counts.compute_prefix_token_counts(
        create_df(spark, []), model
    ).isEmpty()


def test_job_counts_full_text_regardless_of_length(spark, count, tmp_path):
    texts = [random_text(random.Random(2), size, "fr") for size in (0, 50, 250_000)]
    create_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_tuples(jobs.document_tokens(spark, str(tmp_path)))
    assert [row[1:4] for row in actual] == [
        (len(text.encode()), count(text), count(text) > 4096) for text in texts
    ]
    assert count(texts[2][: actual[2][4]]) <= 4096 < count(texts[2][: actual[2][4] + 1])
