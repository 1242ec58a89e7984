"""Test the quality classifier on held-out labels, and text statistics against hand-computed values."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import create_df, random_text, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm import jobs
from wagemill.llm.quality import score_quality, train_quality_model
from wagemill.llm.text_statistics import STATISTICS, compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    blank_stats, stats = compute_text_statistics(
        pa.array([" \n", "Go go go\nGo go go\nlonger, 1$"])
    )
    raw_stats = [*np.expm1(stats[:3]), *np.sin(stats[3:]) ** 2]
    expected = [
        8,
        21 / 8,
        8 / 3,
        7 / 8,
        4 / 8,
        3 / 8,
        1 / 8,
        1 / 3,
        2 / 18,
        1 / 21,
        1 / 21,
        1 / 21,
    ]
    assert dict(zip(STATISTICS, raw_stats)) == pytest.approx(
        dict(zip(STATISTICS, expected))
    )
    assert not blank_stats.any()


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = spark.read.parquet(str(data_dir / "labels.parquet")).selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    baseline, flipped = (
        collect_sorted_tuples(jobs.quality_scores(spark, str(path)))
        for path in (data_dir, tmp_path)
    )
    assert [row[2] for row in baseline] == pytest.approx(
        [row[2] for row in flipped], abs=1e-9
    )
    true_labels = dict(
        collect_sorted_tuples(
            pq.read_table(data_dir / "labels.parquet"), "doc_id", "quality"
        )
    )
    for label in (0, 1):
        predictions = [
            pred
            for i, held_out, _, pred in baseline
            if held_out and true_labels.get(i) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, 40 + 9 * i) if i % 2 else "BUY $$$ " * (9 + i))
        for i in range(20)
    ]
    labels = [(i, i % 2) for i in range(16)] + [
        (1, 1),
        (17, 0),
        (17, 1),
        (18, None),
        (None, 0),
    ]
    edge_case_rows = [
        rows[1],
        (20, None),
        (21, ""),
        (22, "x " * 300_000),
        (None, rows[1][1]),
    ]
    docs = with_conflicting_columns(create_df(spark, rows + edge_case_rows))
    model = train_quality_model(
        docs, with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    )
    actual = collect_sorted_tuples(score_quality(docs, model))
    scores = dict(actual)
    assert len(actual) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[i]) for i in range(20)] == [i % 2 for i in range(20)]
    assert scores[20] == scores[21] and scores[None] == pytest.approx(scores[1])


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = create_df(spark, [(1, "some words"), (2, "$$$")])
    model = train_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert all(
        math.isclose(actual, score)
        for _, actual in collect_sorted_tuples(score_quality(docs, model))
    )
    assert score_quality(create_df(spark, []), model).isEmpty()
